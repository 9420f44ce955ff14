"""Convert a stream of upserts into a signed changelog for incremental aggregation."""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def build_upsert_changelog(
    stream: DataFrame,
    key: str,
    time_column: str,
    sequence_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Emit ``columns`` with a ``sign`` of 1 for each key's new latest row and -1 for the row it replaces.

    Rows are ordered by the string ``time_column``, then by the numeric ``sequence_column``; neither may be null.
    Duplicates and rows older than the key's latest are ignored. The state holds one compact row per key.
    """
    output_columns = pd.Index(["new", "old"])

    def keep_latest_per_key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The stateful operator has no map-side combine, so deduplicate before the shuffle to limit hot-key skew.
        for batch in batches:
            yield batch.sort_values(["time", "serial"]).drop_duplicates(
                "key", keep="last"
            )

    def update_state(
        _key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        old = state.getOption
        new = max(tuple(row[1:]) for batch in batches for row in batch.to_numpy())
        if old is None or new[:2] > old[:2]:
            state.update(new)
            yield pd.DataFrame([(new[2], old and old[2])], columns=output_columns)

    content_schema = stream.select(*columns).schema
    state_schema = "time string, serial bigint, content string"
    serialized_df = stream.select(
        key, time_column, sequence_column, F.to_json(F.struct(*columns))
    ).toDF("key", "time", "serial", "content")
    grouped_by_key = serialized_df.mapInPandas(
        keep_latest_per_key, serialized_df.schema
    ).groupBy("key")
    changes_df = grouped_by_key.applyInPandasWithState(
        update_state,
        "new string, old string",
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    changelog_df = changes_df.selectExpr(
        "explode(map(1, new, -1, old)) AS (sign, content)"
    ).where(F.isnotnull("content"))
    return changelog_df.withColumn(
        "content", F.from_json("content", content_schema)
    ).select("sign", "content.*")
