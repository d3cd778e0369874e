"""Generic operators: ids, key resolution, validation, idempotent appends."""
