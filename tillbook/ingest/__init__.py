"""CSV ingestion: line-by-line loading of processor export files and bulk loading of whole tables."""
