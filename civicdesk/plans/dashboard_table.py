"""Every panel of the dashboard for every saved filter, as one table.

Which filters a request matches depends only on its borough, status and creation
time. So these combinations are matched, not the requests, and combinations that
match the same filters share an `audience`. The requests are read once: those with
an audience are written down with the columns that panels show, and all panels are
made from that copy, so they show the same state.

Each panel counts by audience first and only then spreads the counts over the
audience's filters, so its work grows with distinct values times filters, not with
requests times filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.operators.topk import dominant_value, grouped_counts, key_order
from civicdesk.plans.dashboard import grid_cells
from civicdesk.plans.saved_filters import SETTINGS, creation_day, matching_filters
from civicdesk.session import staged

SEEN_BY_FILTERS = ["borough", "status", "day", "at_midnight"]
SHOWN = ["agency_name", "complaint_type", "incident_zip", "incident_address"]
PANEL_COLUMNS = ["filter_id", "panel", "item", "detail", "count", "days"]


def audiences(requests: DataFrame, settings: DataFrame) -> DataFrame:
    """Each combination that some filter matches, with the `filter_ids` and a name for that set, `audience`."""
    combinations = requests.select(*SEEN_BY_FILTERS).distinct()
    matched = matching_filters(combinations, settings).groupBy(*SEEN_BY_FILTERS)
    sets = matched.agg(F.array_sort(F.collect_set("filter_id")).alias("filter_ids"))
    return sets.withColumn("audience", F.md5(F.array_join(F.col("filter_ids").cast("array<string>"), ",")))


def _with_audience(requests: DataFrame, known: DataFrame) -> DataFrame:
    same = [requests[name].eqNullSafe(known[name]) for name in SEEN_BY_FILTERS]
    return requests.join(known, same).select(*[requests[name] for name in requests.columns], "audience")


def _top(counts: DataFrame, k: int, keys: list[str]) -> DataFrame:
    """The k largest counts of each filter, ties by the keys."""
    order = Window.partitionBy("filter_id").orderBy(F.col("count").desc(), *key_order(keys))
    return counts.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)


def _panel(rows: DataFrame, name: str, item: str | None = None, detail: str | None = None, days: str | None = None) -> DataFrame:
    def column(source, kind):
        return (F.col(source) if source else F.lit(None)).cast(kind)

    return rows.select(
        "filter_id",
        F.lit(name).alias("panel"),
        column(item, "string").alias("item"),
        column(detail, "string").alias("detail"),
        F.col("count").cast("bigint").alias("count"),
        column(days, "bigint").alias("days"),
    )


def dashboard_table(requests: DataFrame, filters: DataFrame) -> DataFrame:
    """One row per filter, panel and row of that panel, written to the shared folder and read from there.

    `item`, `detail` and `count` hold what the panel shows; `days` is set for repeat
    addresses only. A filter that matches nothing has its total of 0 and no other row.
    """
    settings = filters.select(*SETTINGS)
    narrow = requests.select("borough", "status", *creation_day(), *SHOWN, *grid_cells())
    known = staged(audiences(narrow, settings), "audiences")
    seen = staged(_with_audience(narrow, known), "seen-requests")
    members = known.select("audience", F.explode("filter_ids").alias("filter_id")).distinct()

    def per_filter(rows: DataFrame, *keys: str) -> DataFrame:
        counts = grouped_counts(rows, ["audience", *keys]).join(members, "audience")
        return counts.groupBy("filter_id", *keys).agg(F.sum("count").alias("count"))

    totals = settings.select("filter_id").join(per_filter(seen), "filter_id", "left").fillna(0, ["count"])
    types = per_filter(seen, "complaint_type")
    agencies = per_filter(seen.where("agency_name is not null"), "agency_name")
    boroughs = per_filter(seen.where("borough is not null"), "borough")
    cells = per_filter(seen.where("lat_cell is not null"), "lat_cell", "lon_cell")

    zip_boroughs = per_filter(seen.where("incident_zip is not null and borough is not null"), "incident_zip", "borough")
    in_zip = zip_boroughs.withColumn("place", F.struct("filter_id", "incident_zip"))
    zips = dominant_value(in_zip, "place", "borough").select("place.*", "dominant", F.col("total").alias("count"))

    named = settings.where("zip <> ''").select("filter_id", F.col("zip").alias("incident_zip"))
    in_named = seen.join(named.select("incident_zip").distinct(), "incident_zip", "left_semi")
    zip_types = per_filter(in_named, "incident_zip", "complaint_type").join(named, ["filter_id", "incident_zip"], "left_semi")

    panels = [
        _panel(totals, "total_complaints"),
        _panel(_top(types, 15, ["complaint_type"]), "top_complaint_types", "complaint_type"),
        _panel(_top(agencies, 10, ["agency_name"]), "top_agencies", "agency_name"),
        _panel(boroughs, "borough_counts", "borough"),
        _panel(_top(zips, 15, ["incident_zip"]), "top_zips_labeled", "incident_zip", "dominant"),
        _panel(_top(zip_types, 10, ["complaint_type"]), "zip_detail", "complaint_type"),
        _panel(_repeat_addresses(seen, per_filter), "repeat_addresses", "incident_address", "complaint_type", "days"),
        _panel(per_filter(seen, "day", "status"), "daily_status_counts", "day", "status"),
        _panel(cells, "geo_density_grid", "lat_cell", "lon_cell"),
    ]
    table = panels[0]
    for panel in panels[1:]:
        table = table.unionByName(panel)
    return staged(table, "dashboard", partition_by=("panel",)).select(*PANEL_COLUMNS)


def _repeat_addresses(seen: DataFrame, per_filter, more_than: int = 3, k: int = 20) -> DataFrame:
    """Each filter's addresses with repeated complaints of one type, and on how many days.

    Pairs too rare over all filters together are left out before counts are spread over filters.
    """
    pair = ["incident_address", "complaint_type"]
    located = seen.where("incident_address is not null")
    often = grouped_counts(located, pair).where(F.col("count") > more_than)
    candidates = located.join(often, [located[name].eqNullSafe(often[name]) for name in pair], "left_semi")
    repeats = (
        per_filter(candidates, *pair, "day")
        .groupBy("filter_id", *pair)
        .agg(F.sum("count").alias("count"), F.count("day").alias("days"))
        .where(F.col("count") > more_than)
    )
    return _top(repeats, k, pair)
