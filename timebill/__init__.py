"""Set-based time billing on Spark.

Turns tables or streams of posted work time into priced ledger rows:
intake checks, user and case resolution, effective-dated price lists,
tiered discounts and markups, invoice narratives, outcomes per posting,
and incremental sync of the case and work-code catalogs.
"""

from timebill.config import PostingParams, SyncParams

__all__ = ["PostingParams", "SyncParams"]
