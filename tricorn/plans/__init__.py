"""Query plan building blocks: lineage truncation, skew-aware joins and row indexing."""
