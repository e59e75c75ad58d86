"""Text-corpus jobs for preparing training data: licence scans, decontamination,
language-model scoring, sharding, URL filters, line and document deduplication,
secret scans, quality rules and sequence packing."""
