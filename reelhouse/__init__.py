"""reelhouse: whole-table data jobs for a streaming-TV catalogue and a book shop's pages.

Bulk loading with natural-key resolution and rejects, constraint and business-rule
audits, per-viewer metrics, audience reports and rankings, HTML-to-table
extraction, and streaming ingestion, all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
