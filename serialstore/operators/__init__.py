"""DataFrame operators: serial numbering, checks, insert-if-absent, reads, audits."""
