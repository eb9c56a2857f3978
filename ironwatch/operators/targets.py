"""Requests to add, change and delete notification targets.

Requests are applied in order.  A change replaces all values of a target but its signing secret, which stays unless the
request sets or clears it.  Secrets stay in the stored table: what requests return, and what screens list, only says whether there is
one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ironwatch.functions.exprs import blank

ADD, CHANGE, DELETE = "add", "change", "delete"
STORED = ["webhook_id", "name", "webhook_type", "webhook_url", "webhook_sign_secret", "min_risk_level", "enabled"]
#: Columns of a request.  ``clear_secret`` asks for the stored secret to be removed.
REQUEST = ("request_no bigint, action string, webhook_id bigint, name string, webhook_type string, webhook_url string, "
           "webhook_sign_secret string, min_risk_level string, enabled int, clear_secret boolean")


def _text(name: str, default: str | None = None) -> Column:
    return F.when(~blank(name), F.trim(name)).otherwise(F.lit(default))


def checked(requests: DataFrame) -> DataFrame:
    """``accepted`` and the values that a request stores, trimmed and with defaults.  A target needs a name and an
    address, a change or deletion an id, and no request may both set and clear the secret."""
    complete = ~blank("name") & ~blank("webhook_url") | (F.col("action") == DELETE)
    both = F.coalesce(F.col("clear_secret"), F.lit(False)) & ~blank("webhook_sign_secret")
    accepted = F.coalesce(F.col("action").isin(ADD, CHANGE, DELETE) & F.col("webhook_id").isNotNull() & complete & ~both,
                          F.lit(False))
    enabled = F.when(F.col("enabled") == 0, 0).otherwise(1)
    return requests.select(
        "request_no", "action", "webhook_id", "clear_secret", accepted.alias("accepted"), _text("name").alias("name"),
        _text("webhook_type", "GENERIC").alias("webhook_type"), _text("webhook_url").alias("webhook_url"),
        _text("webhook_sign_secret").alias("webhook_sign_secret"),
        _text("min_risk_level", "HIGH").alias("min_risk_level"), enabled.cast("int").alias("enabled"))


def replay(requests: DataFrame, stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply ``requests`` to the ``stored`` targets in order of ``request_no``.

    Gives the new table and the outcome of every request: ``accepted``, ``applied`` (false for changes and deletions of
    unknown ids) and what the target holds afterwards.  Adding an id that exists replaces it."""
    rows = checked(requests)
    if stored is not None:
        before = stored.select(*STORED).withColumns({
            "request_no": F.lit(None).cast("bigint"), "action": F.lit(ADD), "clear_secret": F.lit(False),
            "accepted": F.lit(True)})
        rows = rows.unionByName(before)
    # what is known of a target at each request follows from the requests before it; each target has its own few
    usable = Window.partitionBy("webhook_id", "accepted").orderBy(F.asc_nulls_first("request_no"))
    so_far = usable.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = usable.rowsBetween(Window.unboundedPreceding, -1)
    last = lambda action, frame: F.max(F.when(F.col("action") == action, F.col("_no"))).over(frame)
    rows = rows.withColumn("_no", F.row_number().over(usable))
    rows = rows.withColumn("_known", F.coalesce(last(ADD, earlier) > F.coalesce(last(DELETE, earlier), F.lit(0)), F.lit(False)))
    applied = F.col("accepted") & ((F.col("action") == ADD) | F.col("_known"))
    # an added target starts without a secret, a change may leave it as it is
    secret = F.when(~applied, F.lit(None)).when(
        (F.col("action") != CHANGE) | F.col("webhook_sign_secret").isNotNull() | F.coalesce("clear_secret", F.lit(False)),
        F.struct(F.col("webhook_sign_secret").alias("value")))
    rows = rows.withColumn("applied", applied).withColumn("_secret", F.last(secret, ignorenulls=True).over(so_far))
    values = [c for c in STORED if c not in ("webhook_id", "webhook_sign_secret")]
    state = F.last(F.when(F.col("applied"), F.struct("action", *values)), ignorenulls=True).over(so_far)
    rows = rows.withColumn("_state", F.when(F.col("accepted"), state)).withColumn(
        "_exists", F.coalesce(F.col("_state.action") != DELETE, F.lit(False)))
    held = [F.when(F.col("_exists"), F.col(f"_state.{c}")).alias(c) for c in values]
    configured = (F.col("_exists") & F.col("_secret.value").isNotNull()).cast("int")
    outcome = rows.where(F.col("request_no").isNotNull()).select(
        "request_no", "action", "webhook_id", "accepted", "applied", *held, configured.alias("sign_secret_configured"))
    newest = rows.where("accepted").groupBy("webhook_id").agg(
        F.max_by(F.struct("_exists", "_state", "_secret"), "_no").alias("_n")).where("_n._exists")
    table = newest.select("webhook_id", *[F.col(f"_n._state.{c}").alias(c) for c in values],
                          F.col("_n._secret.value").alias("webhook_sign_secret")).select(*STORED)
    return table, outcome
