"""tallyframe: composable PySpark DataFrame operators for table analytics.

Filters, joins, grouped reports, ranking, reshaping and text counts; streak,
session and retention analysis; confidence intervals and hypothesis tests over
tables; the profiles, histograms and correlations behind charts; and the batch
and streaming jobs that turn raw deliveries into clean tables.

Every operator is a ``DataFrame -> DataFrame`` function that stays lazy, so it
composes with ``df.transform`` and lets Catalyst plan the whole query.
"""

from tallyframe.session import build_session

__all__ = ["build_session"]
