"""How soon a day's requests had landed, to decide when daily reports can run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import SECONDS_PER_DAY, epoch_seconds

#: Hours after a day's end at which its landed requests are counted.
HOURS = (1, 6, 24)
READY_PERCENT = 99


def day_completeness(requests: DataFrame, log_files: DataFrame) -> DataFrame:
    """Per UTC day: ``requests``, those landed ``by_1h``, ``by_6h`` and ``by_24h`` after its end, ``unlisted`` ones
    (their file is not in the manifest), ``ready_at`` (when 99% had landed; NULL if never) and ``last_landed_at``.

    Requests (with ``file_path``) are counted per file and day before they meet the manifest, so the running sum over
    a day's landing times sees files, not requests.
    """
    day_no = F.floor(epoch_seconds("timestamp") / SECONDS_PER_DAY).alias("day_no")
    per_file = requests.where("timestamp IS NOT NULL").groupBy("file_path", day_no).agg(F.count(F.lit(1)).alias("n"))
    landed = per_file.join(log_files.select("file_path", "landed_at"), "file_path", "left").groupBy("day_no", "landed_at").agg(F.sum("n").alias("n"))
    day = Window.partitionBy("day_no")
    known = F.when(F.col("landed_at").isNotNull(), F.col("n")).otherwise(0)
    upto = F.sum(known).over(day.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = landed.withColumns({"upto": upto, "total": F.sum("n").over(day)})
    ready = (F.col("upto") * 100 >= F.col("total") * READY_PERCENT) & F.col("landed_at").isNotNull()

    def landed_by(hours: int):
        end = F.timestamp_seconds((F.col("day_no") + 1) * SECONDS_PER_DAY + hours * 3600)
        return F.sum(F.when(F.col("landed_at") <= end, F.col("n")).otherwise(0)).alias(f"by_{hours}h")

    return ranked.groupBy(F.date_from_unix_date(F.col("day_no").cast("int")).alias("day"), "day_no").agg(
        F.sum("n").alias("requests"), *map(landed_by, HOURS),
        F.sum(F.when(F.col("landed_at").isNull(), F.col("n")).otherwise(0)).alias("unlisted"),
        F.min(F.when(ready, F.col("landed_at"))).alias("ready_at"), F.max("landed_at").alias("last_landed_at"),
    ).drop("day_no")
