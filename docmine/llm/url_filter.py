"""Filter captured pages by dated domain lists, as the lists stood when a page was fetched.

List entries are dated events: a domain is listed on one day and may be delisted on another.
They become validity intervals, and each capture meets the interval of its day. An entry for a
domain covers its subdomains. Days, not captures, meet the list: captures are first
reduced to distinct pairs of host and day, so a host with much of the corpus costs no more
than its number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user, port and final dot; null if it has none."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, HOST, 1)), r"\.$", "")
    return F.when(host != "", host)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``domain, valid_from, valid_to`` for rows of ``domain, dated, listed``.

    An entry holds from its day on, until the day (exclusive) of the next entry that changes it;
    ``valid_to`` is null while it still holds. Of entries of one day, listing wins. Domains are
    compared in lower case without outer dots; rows with a null are left out.
    """
    days = (entries.select(F.expr("lower(trim(BOTH '.' FROM trim(domain)))").alias("domain"),
                           F.to_date("dated").alias("day"), "listed")
            .where("domain != '' AND day IS NOT NULL AND listed IS NOT NULL")
            .groupBy("domain", "day").agg(F.max("listed").alias("listed")))
    history = Window.partitionBy("domain").orderBy("day")
    changes = (days.withColumn("before", F.lag("listed", 1, False).over(history)).where("listed != before"))
    return (changes.withColumn("valid_to", F.lead("day").over(history)).where("listed")
            .select("domain", F.col("day").alias("valid_from"), "valid_to"))


def filter_urls(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                time_col: str = "fetched_at") -> DataFrame:
    """One row per capture: ``page_id, url, host, fetched_on, blocked, matched, listed_since``.

    ``matched`` is the longest listed domain that covers the host on that day. Captures
    without a host or a time are not blocked. Repeated captures stay, other columns don't.
    """
    rows = captures.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                           host_of(F.col(url_col)).alias("host"), F.to_date(time_col).alias("fetched_on"))
    labels = F.split("host", r"\.")
    covering = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    visits = (rows.select("host", "fetched_on").where("host IS NOT NULL AND fetched_on IS NOT NULL").distinct()
              .select("host", "fetched_on", F.explode(covering).alias("domain")))
    listed = validity_intervals(entries)
    active = (F.col("fetched_on") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_on") < F.col("valid_to")))
    verdicts = (visits.join(listed, "domain").where(active).groupBy("host", "fetched_on")
                .agg(F.max(F.struct(F.length("domain"), "domain", "valid_from")).alias("hit"))
                .select("host", "fetched_on", F.col("hit.domain").alias("matched"),
                        F.col("hit.valid_from").alias("listed_since")))
    return (rows.join(verdicts, ["host", "fetched_on"], "left")
            .select("page_id", "url", "host", "fetched_on", F.col("matched").isNotNull().alias("blocked"),
                    "matched", "listed_since"))
