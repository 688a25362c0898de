"""Tests comparing generic operators to brute force on small random inputs with ties and nulls."""

import random
import statistics
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quartermark.operators import lineage
from quartermark.operators.asof import (
    History,
    asof_join,
    get_latest_rows,
    build_timeline,
)
from quartermark.operators.correlation import find_top_correlations
from quartermark.operators.intervals import interval_join, value_runs, value_spans
from quartermark.operators.keyed import max_row_per_key, upsert
from quartermark.operators.ranking import Ranking, median, with_ranks
from quartermark.operators.windows import with_running_top_n
from tests.compare import collect_sorted_rows
from tests.markets import make_dataframe

EVENTS_SCHEMA = "ts_code string, day date, first double, second string"


def day(offset):
    return date(2020, 1, 1) + timedelta(offset)


def nulls_lowest(values):
    return [(value is not None, value) for value in values]


@pytest.fixture
def events():
    rng = random.Random(3)
    numbers = [None, -1.0, 0.0, 2.0]
    strings = [None, "", "DE", "IN", "in", "𠮟", "ｚ"]
    return [
        (
            rng.choice("aaabc"),
            day(rng.randrange(3, 20)),
            rng.choice(numbers),
            rng.choice(strings),
        )
        for _ in range(80)
    ]


def get_latest_event(events, code, as_of):
    candidates = [row[1:] for row in events if row[0] == code and row[1] <= as_of]
    return max(candidates, key=nulls_lowest, default=(None, None, None))


def test_max_row_per_key_keeps_whole_rows(spark, events):
    df = make_dataframe(spark, EVENTS_SCHEMA, events)
    expected = [(code, *get_latest_event(events, code, date.max)) for code in "abc"]
    assert collect_sorted_rows(max_row_per_key(df, ["ts_code"], by=["day"])) == expected
    assert collect_sorted_rows(get_latest_rows([History(df, "day")])) == expected


@pytest.mark.parametrize("thinned", [False, True])
@pytest.mark.parametrize("or_earliest", [False, True])
def test_asof_join(spark, events, thinned, or_earliest):
    days = [day(offset) for offset in (0, 5, 6, 12, 30)]
    lookups = [(code, as_of) for code in "abcd" for as_of in days for _ in range(2)]
    history = History(make_dataframe(spark, EVENTS_SCHEMA, events), "day").read_on(
        days if thinned else []
    )
    lookups_df = make_dataframe(spark, "ts_code string, asked date", lookups)

    def get_expected_match(code, as_of):
        first_day = min((row[1] for row in events if row[0] == code), default=as_of)
        return get_latest_event(
            events, code, max(as_of, first_day) if or_earliest else as_of
        )

    result = asof_join(lookups_df, history, "asked", or_earliest=or_earliest)
    assert collect_sorted_rows(result) == [
        (code, as_of, *get_expected_match(code, as_of)) for code, as_of in lookups
    ]


def test_slowly_changing_history_is_compacted_without_changing_values(spark):
    start = date(1969, 7, 1)
    days = [start + timedelta(offset) for offset in range(640)]
    rows = [
        ("a", dt, 1.0 if dt < days[400] else 2.0, "x")
        for dt in days
        if dt.weekday() < 5
    ]
    rows += [
        ("a", days[0], 1.0, "y"),
        ("a", days[70], 9.0, None),
        ("a", days[71], None, "z"),
    ]
    rows += [("a", days[74], None, None), ("b", days[300], None, None)]
    history = History(make_dataframe(spark, EVENTS_SCHEMA, rows), "day", is_steady=True)
    lookups = [(code, as_of) for code in "ab" for as_of in days]
    result = asof_join(
        make_dataframe(spark, "ts_code string, asked date", lookups), history, "asked"
    )
    expected = [(*lookup, *get_latest_event(rows, *lookup)[1:]) for lookup in lookups]
    assert collect_sorted_rows(result.drop("day")) == expected
    assert build_timeline([history]).count() < len(rows) / 5


def test_timeline_forward_fills_each_history_without_gaps(spark, events):
    left, right = events[:40], events[40:]
    right_df = make_dataframe(
        spark, "ts_code string, other_day date, third double, fourth string", right
    )
    result = build_timeline(
        [
            History(make_dataframe(spark, EVENTS_SCHEMA, left), "day"),
            History(right_df, "other_day"),
        ]
    )
    expected = []
    for code in "abc":
        starts = sorted({row[1] for row in events if row[0] == code})
        ends = [*(start - timedelta(1) for start in starts[1:]), None]
        for start, end in zip(starts, ends):
            latest_values = (
                *get_latest_event(left, code, start),
                *get_latest_event(right, code, start),
            )
            expected.append((code, start, end, *latest_values))
    assert collect_sorted_rows(result) == expected


def test_value_spans_can_overlap_but_value_runs_do_not(spark):
    values = [
        ("a", day(offset), value) for offset, value in enumerate([1.0, 1.0, 2.0, 1.0])
    ]
    df = make_dataframe(spark, "key string, day date, value double", values)
    spans = value_spans(df, "key", "value", "day")
    assert collect_sorted_rows(spans) == [
        ("a", day(0), day(3), 1.0, 1),
        ("a", day(2), day(2), 2.0, 1),
    ]
    runs = value_runs(df, "key", "value", "day")
    assert collect_sorted_rows(runs) == [
        ("a", day(0), day(1), 1.0, 2),
        ("a", day(2), day(2), 2.0, 1),
        ("a", day(3), None, 1.0, 1),
    ]
    lookups_df = make_dataframe(
        spark, "key string, at date", [("a", day(2)), ("a", day(9)), ("b", day(2))]
    )
    assert collect_sorted_rows(
        interval_join(lookups_df, spans, "key", "at"), "value"
    ) == [(1.0,), (2.0,)]
    assert collect_sorted_rows(interval_join(lookups_df, runs, "key", "at"), "at") == [
        (day(2),),
        (day(9),),
    ]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    current = make_dataframe(
        spark, "key string, value double", [("a", 1.0), ("b", 2.0)]
    )
    changes = make_dataframe(
        spark, "value double, key string", [(None, "b"), (3.0, "c")]
    )
    merged = upsert(current, changes, ["key"])
    assert collect_sorted_rows(merged) == [("a", 1.0), ("b", None), ("c", 3.0)]
    assert collect_sorted_rows(upsert(merged, changes, ["key"])) == collect_sorted_rows(
        merged
    )


def test_running_top_n_keeps_latest_version_of_largest_items(spark):
    rng = random.Random(5)
    updates = [(seq, rng.randrange(2 + seq // 5)) for seq in range(60)]
    df = make_dataframe(spark, "turn int, id int", updates).withColumn(
        "key", F.col("turn") >= 0
    )
    window = Window.partitionBy("key").orderBy("turn")
    result = with_running_top_n(
        df, window, F.struct("id", "turn"), "id", ["a", "b", "c"]
    )
    for seq, *top_items in collect_sorted_rows(result, "turn", "a", "b", "c"):
        latest_versions = {item: version for version, item in updates[: seq + 1]}
        assert [tuple(item) for item in top_items if item] == sorted(
            latest_versions.items(), reverse=True
        )[:3]


@pytest.mark.parametrize("sliced", [False, True])
def test_ranks_and_medians_are_exact(spark, request, sliced):
    if sliced:
        request.getfixturevalue("sliced_ranking")
    rng = random.Random(7)
    groups = {
        "mostly tied": [rng.choice([1.0] * 7 + [None, 0.0, 5.0]) for _ in range(200)],
        None: [float(rng.randrange(-50, 50)) for _ in range(100)],
        "all null": [None] * 9,
        "small": [3.0, None, 1.0],
    }
    values = [(key, value) for key, members in groups.items() for value in members]
    rng.shuffle(values)
    df = make_dataframe(spark, "key string, value double", values)
    ranked = with_ranks(df, ["key"], {"rank": Ranking("value")})

    non_null = {
        key: [v for v in members if v is not None] for key, members in groups.items()
    }
    result = ranked.collect()
    assert len(result) == len(values)
    for key, value, rank in result:
        if value is None:
            assert rank is None
            continue
        at_or_below = [other for other in non_null[key] if other <= value]
        count_below = len(at_or_below) - at_or_below.count(value)
        assert tuple(rank) == (
            count_below,
            len(at_or_below),
            sum(at_or_below),
            len(non_null[key]),
        )
    medians = dict(ranked.groupBy("key").agg(median("value", "rank")).collect())
    assert medians == {
        key: statistics.median(v) if v else None for key, v in non_null.items()
    }


@pytest.mark.parametrize("block_size", [3, 100])
def test_top_correlations_handle_duplicates_constants_and_short_overlaps(
    spark, block_size
):
    rng = np.random.default_rng(11)
    matrix = rng.normal(size=(14, 40))
    matrix[rng.random(matrix.shape) < 0.2] = np.nan
    matrix[1:6] = matrix[0]
    matrix[6] = 0.1
    matrix[7] = 1 + 1e-9 * matrix[8]
    matrix[9, :20], matrix[10, 20:], matrix[11, 8:] = 0.3, np.nan, np.nan
    ids = [f"s{i:02d}" for i in range(len(matrix))]

    expected = []
    for series_id, x in zip(ids, matrix):
        candidates = []
        for other_id, y in zip(ids, matrix):
            overlap = ~np.isnan(x + y)
            if (
                other_id != series_id
                and overlap.sum() >= 10
                and np.ptp(x[overlap])
                and np.ptp(y[overlap])
            ):
                candidates.append(
                    (-np.corrcoef(x[overlap], y[overlap])[0, 1], other_id)
                )
        for rank, (negated_corr, other_id) in enumerate(
            sorted(candidates)[:3], start=1
        ):
            expected.append((series_id, rank, other_id, pytest.approx(-negated_corr)))

    cells = [(ids[i], int(j), matrix[i, j]) for i, j in np.argwhere(~np.isnan(matrix))]
    series = (
        make_dataframe(spark, "id string, at int, value double", cells)
        .groupBy("id")
        .agg(F.collect_list(F.struct("at", "value")).alias("cells"))
        .selectExpr(
            "id", "'all' AS group", "cells.at AS positions", "cells.value AS values"
        )
    )
    result = find_top_correlations(
        series, 40, partners=3, min_common=10, block_size=block_size
    )
    assert (
        collect_sorted_rows(result, "id", "place", "partner", "correlation") == expected
    )


@pytest.mark.parametrize(("rows", "is_broadcast"), [(3, True), (4, False)])
def test_broadcast_hint_applies_only_to_small_inputs(
    spark, configure, monkeypatch, capsys, rows, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(lineage, "BROADCAST_ROWS", 3)
    spark.range(9).join(lineage.broadcast_if_small(spark.range(rows)), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_temp_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in lineage.new_temp_path(
        spark, "scratch"
    )


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lineage.get_shared_dir(spark)


def test_history_is_pruned_only_up_to_first_lookup_when_dates_span_centuries(
    spark, events
):
    days = [day(5), day(12), date(2999, 1, 1)]
    history = History(make_dataframe(spark, EVENTS_SCHEMA, events), "day").thinned_for(
        days
    )
    assert history.read_days == (day(5),)
    lookups_df = make_dataframe(
        spark, "ts_code string, asked date", [("a", as_of) for as_of in days]
    )
    expected = [("a", as_of, *get_latest_event(events, "a", as_of)) for as_of in days]
    assert collect_sorted_rows(asof_join(lookups_df, history, "asked")) == expected
