"""Jobs: reports, metrics, rules, checks, loaders and the page-to-book pipeline."""
