"""Incremental planning: the date spine, the processed-dates ledger and the run plan.

A run reports every day from a configured first date up to its run date
(``as_of``).  The ledger records the days earlier runs processed; a run resumes
at the earliest day the ledger lacks, scanning one look-back day before it so
that the first reported day still gets its change.
"""
