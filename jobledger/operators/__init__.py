"""Table-level building blocks: de-duplication, the line ledger, roll-ups, audits, paging."""
