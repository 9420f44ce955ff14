"""Compare the generic operators with naive implementations on skewed data with one hot key."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.brute_force.groups import find_connected_components
from tests.brute_force.values import group_by, get_latest_row
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    settings,
)
from wattledger.operators import ordering
from wattledger.operators.components import connected_components, star_edges
from wattledger.operators.joins import asof_join, lookup_join
from wattledger.operators.medians import exact_medians
from wattledger.operators.vendor_names import group_vendor_names

SCHEMA = "id bigint, name string, moment int, amount double"

# Lower the thresholds so that Spark treats a few thousand rows as a large, skewed join.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def make_skewed_rows(seed: int, count: int = 900) -> list[dict]:
    rng = random.Random(seed)
    names = ["hot"] * 60 + [
        f"{letter}{number}" for letter in "az" for number in range(30)
    ]
    return [
        {
            "id": row_id,
            "name": rng.choice(names),
            "moment": rng.randrange(40),
            "amount": float(rng.randrange(99)),
        }
        for row_id in range(count)
    ]


@pytest.fixture
def rows(spark):
    return create_df(spark, SCHEMA, make_skewed_rows(1)).repartition(5)


def test_hot_key_is_split_into_balanced_slices(rows):
    sliced_df = ordering.sort_into_slices(rows, ["name", "moment", "id"])
    assert (
        max(
            size
            for _, size in sliced_df.groupBy(ordering.SLICE_ID_COLUMN).count().collect()
        )
        < 900 / 4
    )


def test_positions_match_global_row_number(rows):
    order = [F.desc("name"), "id"]
    expected_df = rows.withColumns(
        {"position": F.row_number().over(Window.orderBy(*order)), "total": F.lit(900)}
    )
    assert_same_rows(
        ordering.with_position(rows, order, "position", "total"),
        collect_rows(expected_df),
    )


def test_exclusive_prefix_sum_matches_global_window(rows):
    expected_df = rows.withColumn(
        "before", F.sum("moment").over(Window.orderBy("name", "id")) - F.col("moment")
    )
    assert_same_rows(
        ordering.with_exclusive_prefix_sum(rows, ["name", "id"], "moment", "before"),
        collect_rows(expected_df),
    )


def test_batches_are_ordered_and_contain_each_row_once(rows):
    expected = [
        row["id"]
        for row in sorted(make_skewed_rows(1), key=lambda row: (row["name"], row["id"]))
    ]
    batches = ordering.iter_ordered_batches(rows, ["name", "id"], 400)
    actual = [
        ({row.id for row in batch_df.collect()}, count) for batch_df, count in batches
    ]
    assert actual == [
        (set(expected[:400]), 400),
        (set(expected[400:800]), 400),
        (set(expected[800:]), 100),
    ]


def test_lag_lead_matches_window_partitioned_by_key(rows):
    window = Window.partitionBy("name").orderBy("moment", "id")
    payload = F.struct("id", "amount")
    window_functions = {
        "place": F.row_number(),
        "previous": F.lag(payload),
        "following": F.lead(payload),
    }
    expected_df = rows.withColumns(
        {name: function.over(window) for name, function in window_functions.items()}
    )
    assert_same_rows(
        ordering.with_lag_lead(rows, "name", ["moment", "id"], ["id", "amount"]),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("version_count", [0, 6, 500])
def test_asof_join_finds_latest_version_across_slices(spark, rows, version_count):
    versions = make_skewed_rows(2, version_count)
    versions_df = create_df(spark, SCHEMA, versions).selectExpr(
        "name", "moment AS since", "id AS version"
    )

    def get_expected_version(event):
        candidates = [
            row
            for row in versions
            if row["name"] == event["name"] and row["moment"] <= event["moment"]
        ]
        return get_latest_row(candidates, "moment", "id")["id"] if candidates else None

    expected = [
        event | {"version": get_expected_version(event)}
        for event in make_skewed_rows(1)
    ]
    assert_same_rows(
        asof_join(rows, versions_df, ["name"], "moment", "since", "version"), expected
    )


def test_medians_are_exact(rows):
    expected = [
        {
            "name": name,
            "count": len(group),
            "median": statistics.median(row["amount"] for row in group),
        }
        for (name,), group in group_by(make_skewed_rows(1), "name").items()
    ]
    assert_same_rows(exact_medians(rows, "name", "amount"), expected)


def test_latest_per_key_applies_partial_group_limit_before_shuffle(rows):
    pre_shuffle_plan = get_physical_plan(
        ordering.latest_per_key(rows, ["name"], ["moment", "id"])
    ).split("hashpartitioning")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


def test_lookup_join_with_aggregated_table_uses_skew_join(spark):
    with settings(spark, LARGE_TABLE_CONF):
        skewed_df = spark.range(0, 30000, 1, 8).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
        )
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 30000
        assert "skew=true" in get_physical_plan(joined_df)


def test_star_edge_count_is_linear_in_group_size(spark):
    members_df = spark.range(1000).selectExpr("id AS node", "least(id, 2) AS shared")
    assert star_edges(members_df, ["shared"]).count() == 997


def test_long_vendor_names_match_at_edit_distance_one_but_not_two(spark):
    name = "".join(random.Random(4).choices("abcdéfgh", k=384))
    edits = [
        (offset, inserted, num_deleted)
        for offset in (0, 127, 128, 255, 256, 383)
        for inserted, num_deleted in (("x", 0), ("y", 1), ("", 1))
    ]
    similar_names = {
        name,
        name + "z",
        *[
            name[:offset] + inserted + name[offset + num_deleted :]
            for offset, inserted, num_deleted in edits
        ],
    }
    dissimilar_names = {"qq" + name, name[:127] + "qq" + name[129:], name[::-1]}
    groups_df = group_vendor_names(
        create_df(
            spark,
            "invoices",
            [{"vendor": vendor} for vendor in similar_names | dissimilar_names],
        )
    )
    expected = dict.fromkeys(similar_names, len(similar_names)) | dict.fromkeys(
        dissimilar_names, 1
    )
    assert dict(groups_df.select("vendor", "group_size").collect()) == expected


def test_connected_components_match_brute_force_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    pairs = [(node, node + 1) for node in range(200)] + [
        (1000, node) for node in range(1001, 1200)
    ]
    pairs += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    edges_df = create_df(
        spark, "a bigint, b bigint", [{"a": a, "b": b} for a, b in pairs + pairs[:9]]
    )
    labels = collect_rows(connected_components(edges_df))
    expected = find_connected_components(
        [set(pair) for pair in pairs], set.intersection
    )
    assert sorted(
        sorted(row["node"] for row in group)
        for group in group_by(labels, "component").values()
    ) == sorted(sorted(set.union(*group)) for group in expected)
