"""Operations for preparing text corpora: de-duplication, screening, scoring and packing."""
