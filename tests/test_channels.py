"""Channel clean-up, redistribution and grid against DuckDB and a worked case."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from brandpulse import jobs
from brandpulse.operators import channels
from brandpulse.operators import channels_sql as c
from tests.compare import assert_same

CASES = [
    (jobs.read_placements, c.READ_PLACEMENTS_SQL),
    (jobs.recipient_weights, c.RECIPIENT_WEIGHTS_SQL),
    (jobs.medium_device_totals, c.MEDIUM_DEVICE_TOTALS_SQL),
    (jobs.reattribute, c.REATTRIBUTE_SQL),
    (jobs.complete_grid, c.COMPLETE_GRID_SQL),
    (jobs.add_attributed, c.ADD_ATTRIBUTED_SQL),
    (jobs.redistribution_loss, c.REDISTRIBUTION_LOSS_SQL),
    (jobs.split_mediums, c.SPLIT_MEDIUMS_SQL),
    (jobs.round_share, c.ROUND_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, mid_dir, duck_mid, job, sql):
    assert_same(job(spark, mid_dir), duck_mid, sql)


def test_placements_match_python_csv(spark, mid_dir):
    """Brute force with Python's csv module over each stored export."""
    from brandpulse.sources.tables import Tables

    exports = Tables(spark, mid_dir).placement_exports().collect()
    want = {}
    for row in exports:
        lines = row.body.replace("\r\n", "\n").split("\n")
        header = next(csv.reader([lines[9]]))
        at_id, at_name = header.index("Placement ID"), header.index("Placement")
        for line in lines[10:]:
            if not line.strip() or line.startswith("Grand Total:"):
                continue
            fields = next(csv.reader(io.StringIO(line)))
            pid = fields[at_id] if at_id < len(fields) else None
            if not pid:
                continue
            name = fields[at_name] if at_name < len(fields) else None
            if pid not in want or (name is not None and (want[pid] is None or name < want[pid])):
                want[pid] = name if pid not in want or name is not None else want[pid]
    got = {r.placement_id: r.placement for r in jobs.read_placements(spark, mid_dir).collect()}
    assert got == want


RULES = [
    (10, "allowed", "direct", None),
    (20, "allowed", "natural search", None),
    (30, "allowed", "paid search", None),
    (40, "allowed", "inoffice", None),
    (50, "allowed", "email", None),
    (60, "allowed", "referring sites", None),
    (70, "allowed", "social", None),
    (120, "medium_map", "(none)", "direct"),
    (130, "medium_map", "organic", "natural search"),
    (140, "medium_map", "cpm", "paid search"),
    (150, "medium_map", "cpc", "paid search"),
    (170, "medium_map", "referral", "referring sites"),
    (180, "source_exact", "t.co", "social"),
    (190, "source_contains", "facebook", "social"),
]


def test_worked_redistribution(spark):
    rows = [
        ("organic", "s1", "desktop", 30, 20),
        ("CPC", "S1", "desktop", 10, 20),
        ("cppc", "s1", "desktop", 10, 5),
        ("(none)", "(direct)", "mobile", 7, 6),
        ("referral", "m.facebook.com", "mobile", 4, 4),
        ("qr", "s9", "tablet", 3, 3),
        ("email", "s2", "mobile", 6, 6),
        ("emial", "s2", "mobile", 4, 2),
        ("e-mail", "s2", "mobile", 2, 2),
    ]
    report = spark.createDataFrame(
        [(1, "202401", m, s, "(not set)", "(not set)", d, a, b) for m, s, d, a, b in rows],
        "view_id long, month string, medium string, source string, campaign string, "
        "ad_content string, device string, sessions long, uvs long",
    )
    rules = spark.createDataFrame(RULES, "rule_id long, rule_kind string, match_value string, target string")
    placements = spark.createDataFrame([], "placement_id string, placement string")
    placement_rules = spark.createDataFrame(
        [], "view_id long, video_keywords array<string>, banner_keywords array<string>"
    )
    clean = channels.clean_channels(report, placements, rules, placement_rules)
    grid = channels.complete_grid(channels.medium_device_totals(clean), rules)
    final = channels.add_attributed(grid, channels.reattribute(clean))
    got = {(r.medium, r.device): (r.sessions, r.uvs) for r in final.collect()}
    assert got == {
        ("natural search", "desktop"): (38, 22),
        ("natural search", "mobile"): (0, 0),
        ("paid search", "desktop"): (12, 22),
        ("paid search", "mobile"): (0, 0),
        ("direct", "desktop"): (0, 0),
        ("direct", "mobile"): (7, 6),
        ("social", "desktop"): (0, 0),
        ("social", "mobile"): (4, 4),
        ("email", "desktop"): (0, 0),
        ("email", "mobile"): (10, 10),
    }
    assert sum(v[0] for v in got.values()) == 71


def test_banner_wins_and_null_placement_unchanged(spark):
    rows = spark.createDataFrame(
        [(1, "display", "x", "desktop", "Site - Video Audio mix"), (1, "display", "x", "desktop", None),
         (1, "display", "x", "desktop", "video lowercase"), (2, "display", "x", "desktop", "Video")],
        "view_id long, medium_clean string, source_clean string, device string, placement string",
    )
    kw = spark.createDataFrame([(1, ["Video"], ["Audio"])], "view_id long, video_keywords array<string>, banner_keywords array<string>")
    got = [r.medium_final for r in channels.classify_placement(rows, kw).orderBy(F.col("placement").asc_nulls_first()).collect()]
    assert got == ["display", "banner", "display", "display"]


def test_source_rules_compute_the_rows_once(spark):
    rows = spark.range(3).selectExpr("'partner' as source_clean", "concat('m', id) as medium_clean")
    rules = spark.createDataFrame(
        [(1, "source_exact", "partner", "first"), (2, "source_contains", "part", "last"), (3, "source_contains", "other", "no")],
        "rule_id int, rule_kind string, match_value string, target string",
    )
    out = channels.override_by_source(rows, rules)
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
    assert [r.medium_clean for r in out.collect()] == ["last"] * 3
