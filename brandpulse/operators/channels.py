"""Traffic channel clean-up, redistribution of mistyped traffic, and the grid.

Input rows are medium report rows (one per brand, month, device, medium,
source, campaign and ad content, with ``sessions`` and ``uvs``). The steps:

1. ``attach_placement``: the ad content is a placement id; add its name.
2. ``normalize_medium``: lower-case medium and source; ``medium_map`` rules
   rename mediums (the last rule for a medium counts).
3. ``override_by_source``: ``source_exact`` / ``source_contains`` rules set
   the medium from the source; when several match, the last rule wins.
4. ``classify_placement``: per-brand keywords found in the placement name
   (case-sensitive substrings) set the medium to ``video``, then ``banner``;
   banner wins, a row without placement is unchanged.
5. ``split_mediums``: rows whose final medium is an ``allowed`` label are
   kept; the others are donors.
6. ``reattribute``: every donor row is spread over the other mediums of its
   brand, source and device in proportion to their totals, sessions and UVs
   separately, each share rounded half-to-even on its own.
7. ``complete_grid`` and ``add_attributed``: allowed medium by device cells,
   zero-filled, plus the shares they received.

Totals are not conserved: donors without recipients, shares given to other
disallowed mediums and rounding all lose traffic, by design.

Rules are data (``channel_rules``, ``placement_rules``) that
joins bring in, so one plan serves every brand. Donors meet the per-medium
weight totals, never raw rows, so a huge ``(direct)`` group costs one
weight row per medium.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


MEASURES = ["sessions", "uvs"]


def attach_placement(rows: DataFrame, placements: DataFrame) -> DataFrame:
    """Add ``placement``: the name of the placement whose id is the ad content."""
    names = placements.select("placement_id", "placement")
    return rows.join(names, rows["ad_content"] == names["placement_id"], "left").drop("placement_id")


def allowed_mediums(rules: DataFrame) -> DataFrame:
    """The medium labels that may appear in the feed."""
    return rules.where(F.col("rule_kind") == "allowed").select(F.col("match_value").alias("medium")).distinct()


def normalize_medium(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Lower-case ``medium`` and ``source``; rename mediums by ``medium_map`` rules.

    Adds ``medium_clean`` and ``source_clean``; other values pass through.
    """
    mapping = (
        rules.where(F.col("rule_kind") == "medium_map")
        .groupBy(F.col("match_value").alias("medium_key"))
        .agg(F.max_by("target", "rule_id").alias("medium_target"))
    )
    lowered = rows.withColumns(
        {"medium_lower": F.lower("medium"), "source_clean": F.lower("source")}
    )
    mapped = lowered.join(mapping, lowered["medium_lower"] == F.col("medium_key"), "left")
    return mapped.withColumn("medium_clean", F.coalesce("medium_target", "medium_lower")).drop(
        "medium_key", "medium_target", "medium_lower"
    )


def override_by_source(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Set ``medium_clean`` from the last source rule that matches, where one does.

    Exact rules join by equality. The few "contains" rules are one array that
    each row's source is held against. So ``rows`` are computed once.
    """
    rule = F.struct("rule_id", "match_value", "target")
    exact = rules.where(F.col("rule_kind") == "source_exact").groupBy(F.col("match_value").alias("source_clean"))
    exact = exact.agg(F.max(rule).alias("exact"))
    contained = rules.where(F.col("rule_kind") == "source_contains").agg(F.collect_list(rule)).scalar()
    held = F.array_max(F.filter("contained", lambda r: F.contains(F.col("source_clean"), r["match_value"])))
    matched = rows.join(exact, "source_clean", "left").withColumn("contained", contained)
    last = F.greatest("exact", held)
    return matched.withColumn("medium_clean", F.coalesce(last["target"], "medium_clean")).drop("exact", "contained")


def classify_placement(rows: DataFrame, placement_rules: DataFrame) -> DataFrame:
    """Add ``medium_final``: ``video`` / ``banner`` by the brand's placement keywords."""
    keywords = placement_rules.select("view_id", "video_keywords", "banner_keywords")
    joined = rows.join(keywords, "view_id", "left")
    name = F.col("placement")

    def found(column: str):
        return F.coalesce(F.exists(F.col(column), lambda k: F.contains(name, k)), F.lit(False))

    final = (
        F.when(name.isNull(), F.col("medium_clean"))
        .when(found("banner_keywords"), F.lit("banner"))
        .when(found("video_keywords"), F.lit("video"))
        .otherwise(F.col("medium_clean"))
    )
    return joined.withColumn("medium_final", final).drop("video_keywords", "banner_keywords")


def split_mediums(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``allowed``: whether the final medium is an allowed feed label."""
    allowed = allowed_mediums(rules).select(F.col("medium").alias("allowed_medium"))
    joined = rows.join(allowed, rows["medium_final"] == F.col("allowed_medium"), "left")
    return joined.withColumn("allowed", F.col("allowed_medium").isNotNull()).drop("allowed_medium")


def clean_channels(
    rows: DataFrame, placements: DataFrame, rules: DataFrame, placement_rules: DataFrame
) -> DataFrame:
    """Steps 1 to 5: cleaned, labelled and split medium report rows."""
    out = attach_placement(rows, placements)
    out = normalize_medium(out, rules)
    out = override_by_source(out, rules)
    out = classify_placement(out, placement_rules)
    return split_mediums(out, rules)


def recipient_weights(clean: DataFrame) -> DataFrame:
    """Sessions and UVs per brand, final medium, cleaned source and device."""
    return clean.groupBy("view_id", "medium_final", "source_clean", "device").agg(
        *[F.sum(m).cast("long").alias(m) for m in MEASURES]
    )


def medium_device_totals(clean: DataFrame) -> DataFrame:
    """Sessions and UVs per brand, final medium and device (UVs are row sums)."""
    return clean.groupBy("view_id", "medium_final", "device").agg(
        *[F.sum(m).cast("long").alias(m) for m in MEASURES]
    )


def round_share(weight, total_others, value):
    """Half-to-even rounding of ``weight / total_others * value``; 0 on a zero total."""
    return F.coalesce(
        F.bround(F.try_divide(weight.cast("double"), total_others.cast("double")) * value.cast("double"), 0),
        F.lit(0.0),
    ).cast("long")


def shares(clean: DataFrame) -> DataFrame:
    """Every donor row's share for every other medium of its brand, source and device.

    Weights are fixed from all rows before any share moves. Donor rows that
    are equal in every value give equal shares, so they are counted once and
    their share multiplied, which keeps per-row rounding exact.
    """
    weights = recipient_weights(clean)
    group = ["view_id", "source_clean", "device"]
    w_group = Window.partitionBy(*group)
    weights = weights.withColumns({f"{m}_group": F.sum(m).over(w_group) for m in MEASURES})
    donors = (
        clean.where(~F.col("allowed"))
        .groupBy(*group, F.col("medium_final").alias("donor_medium"), *MEASURES)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    donor_weight = weights.select(
        *group,
        F.col("medium_final").alias("donor_medium"),
        *[F.col(m).alias(f"{m}_donor") for m in MEASURES],
    )
    donors = donors.join(donor_weight, group + ["donor_medium"])
    recipients = weights.select(
        *group, F.col("medium_final").alias("medium"), *[F.col(m).alias(f"{m}_w") for m in MEASURES],
        *[f"{m}_group" for m in MEASURES],
    )
    pairs = donors.join(recipients, group).where(F.col("medium") != F.col("donor_medium"))
    return pairs.select(
        "view_id",
        "medium",
        "device",
        "donor_medium",
        *[
            (
                round_share(F.col(f"{m}_w"), F.col(f"{m}_group") - F.col(f"{m}_donor"), F.col(m))
                * F.col("copies")
            ).alias(f"{m}_share")
            for m in MEASURES
        ],
    )


def donor_row_shares(clean: DataFrame, report_key: list[str]) -> DataFrame:
    """One row per donor report row and recipient medium with both rounded shares.

    The per-row statement of :func:`shares`, keyed by the report row
    (``report_key``) instead of collapsing equal donor rows.
    """
    weights = recipient_weights(clean)
    group = ["view_id", "source_clean", "device"]
    w_group = Window.partitionBy(*group)
    weights = weights.withColumns({f"{m}_group": F.sum(m).over(w_group) for m in MEASURES})
    donors = clean.where(~F.col("allowed")).select(
        *report_key, "source_clean", F.col("medium_final").alias("donor_medium"), *MEASURES
    )
    donor_weight = weights.select(
        *group,
        F.col("medium_final").alias("donor_medium"),
        *[F.col(m).alias(f"{m}_donor") for m in MEASURES],
    )
    recipients = weights.select(
        *group, F.col("medium_final").alias("recipient_medium"),
        *[F.col(m).alias(f"{m}_w") for m in MEASURES], *[f"{m}_group" for m in MEASURES],
    )
    pairs = donors.join(donor_weight, group + ["donor_medium"]).join(recipients, group)
    pairs = pairs.where(F.col("recipient_medium") != F.col("donor_medium"))
    return pairs.select(
        *report_key,
        "source_clean",
        "donor_medium",
        "recipient_medium",
        *[
            round_share(F.col(f"{m}_w"), F.col(f"{m}_group") - F.col(f"{m}_donor"), F.col(m)).alias(
                "session_share" if m == "sessions" else "uv_share"
            )
            for m in MEASURES
        ],
    )


def reattribute(clean: DataFrame) -> DataFrame:
    """Redistributed sessions and UVs each brand, medium and device receives."""
    return shares(clean).groupBy("view_id", "medium", "device").agg(
        *[F.sum(f"{m}_share").cast("long").alias(m) for m in MEASURES]
    )


def complete_grid(totals: DataFrame, rules: DataFrame) -> DataFrame:
    """Allowed medium by device cells per brand, zero where a pair has no traffic.

    Mediums are the brand's allowed mediums present; devices are those seen
    on its allowed rows. Both sets are small, so the per-brand product is
    a handful of rows.
    """
    allowed = allowed_mediums(rules).select(F.col("medium").alias("medium_final"))
    kept = totals.join(allowed, "medium_final")
    mediums = kept.select("view_id", F.col("medium_final").alias("medium")).distinct()
    devices = kept.select("view_id", "device").distinct()
    grid = mediums.join(devices, "view_id")
    cells = kept.select("view_id", F.col("medium_final").alias("medium"), "device", *MEASURES)
    return grid.join(cells, ["view_id", "medium", "device"], "left").select(
        "view_id", "medium", "device", *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in MEASURES]
    )


def add_attributed(grid: DataFrame, received: DataFrame) -> DataFrame:
    """Grid cells plus the shares they received; shares outside the grid are dropped."""
    extra = received.select(
        "view_id", "medium", "device", *[F.col(m).alias(f"{m}_extra") for m in MEASURES]
    )
    return grid.join(extra, ["view_id", "medium", "device"], "left").select(
        "view_id",
        "medium",
        "device",
        *[(F.col(m) + F.coalesce(f"{m}_extra", F.lit(0))).cast("long").alias(m) for m in MEASURES],
    )


def redistribution_loss(report_rows: DataFrame, final: DataFrame) -> DataFrame:
    """Per brand: sessions and UVs going in (report rows) and out (final grid)."""
    into = report_rows.groupBy("view_id").agg(
        F.sum("sessions").cast("long").alias("sessions_in"), F.sum("uvs").cast("long").alias("uvs_in")
    )
    out = final.groupBy("view_id").agg(
        F.sum("sessions").cast("long").alias("sessions_out"), F.sum("uvs").cast("long").alias("uvs_out")
    )
    joined = into.join(out, "view_id", "left").fillna(0, ["sessions_out", "uvs_out"])
    return joined.select(
        "view_id",
        "sessions_in",
        "sessions_out",
        (F.col("sessions_in") - F.col("sessions_out")).alias("sessions_lost"),
        "uvs_in",
        "uvs_out",
        (F.col("uvs_in") - F.col("uvs_out")).alias("uvs_lost"),
    )
