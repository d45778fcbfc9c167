"""A landing zone where files for all feeds arrive continuously and are retained after loading.

Sender-assigned file ids may repeat or arrive out of order, so files are ranked by a load number assigned in
ingestion order instead. The sender's id is preserved in the audited path.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.feeds import Feed
from ledgerdock.functions.sql import Columns, empty_dataframe, string_literal
from ledgerdock.operators.lookup import lookup_join
from ledgerdock.operators.ordered import with_global_row_numbers
from ledgerdock.scratch import materialize
from ledgerdock.shared_path import SharedPath
from ledgerdock.sources.csv_files import Dialect, parse_csv_lines, with_listed_files
from ledgerdock.sources.delivery import LOAD_ORDER_IDS, Delivery
from ledgerdock.sources.text_files import (
    Lines,
    list_text_files,
    assign_line_numbers,
    scan_text_folders,
)

SENDER_ID = "bigint(substring_index(csv_path, '/file_id=', -1))"
"""A SQL expression that extracts the sender-assigned file id from an audit row."""

_PARTITION_COLUMNS: Columns = {"batch": "bigint", "file_id": "bigint"}


@dataclass(frozen=True)
class LandingZone:
    """Files under ``<feed>/batch=B/file_id=N/``. Each such folder must be moved into place atomically."""

    spark: SparkSession
    path: str
    dialect: Dialect = Dialect(inner_quotes=True)

    def batch_folder(self, feed: Feed, batch: int) -> str:
        """Return the folder for one batch of a feed's files."""
        return f"{self._folder(feed)}/batch={batch}"

    def new_files(
        self, feed: Feed, processed_paths: DataFrame, last_load_number: int
    ) -> Delivery:
        """Read the files whose ``csv_path`` is not in ``processed_paths``.

        Load numbers start after ``last_load_number`` and are ordered by batch and sender-assigned id.
        """
        folder = self._folder(feed)
        csv_path = f"{string_literal(f'{folder}/batch=')} || batch || '/file_id=' || file_id AS csv_path"
        listed_files = list_text_files(
            self.spark, folder, list(_PARTITION_COLUMNS)
        ).selectExpr("*", csv_path)
        numbered_files = with_global_row_numbers(
            listed_files.join(processed_paths, "csv_path", "left_anti"),
            list(_PARTITION_COLUMNS),
            "number",
            last_load_number + 1,
        )
        pending = materialize(numbered_files, first_batch="min(batch)")
        if not pending.row_count:
            return Delivery(
                feed,
                empty_dataframe(self.spark, feed.raw_columns),
                folder,
                id_kind=None,
            )

        batch_filter = f"batch >= {pending.measures['first_batch']}"
        scanned_lines = scan_text_folders(
            self.spark, folder, _PARTITION_COLUMNS, "\n"
        ).filter(batch_filter)
        if pending.is_small:
            # A filtered broadcast join preserves line order and enables dynamic partition pruning.
            scanned_lines = scanned_lines.join(
                pending.select(*_PARTITION_COLUMNS, where=batch_filter).join_side,
                list(_PARTITION_COLUMNS),
                "left_semi",
            )
        lines_by_path = assign_line_numbers(
            scanned_lines.selectExpr("*", csv_path).drop(*_PARTITION_COLUMNS),
            "csv_path",
        )

        files = pending.select("csv_path", "number AS file_id")
        rows, header_candidates = (
            lookup_join(df, files, ["csv_path"], "inner")
            for df in (lines_by_path.rows, lines_by_path.leading)
        )
        lines = Lines(
            rows.drop("csv_path"),
            header_candidates.drop("csv_path"),
            lines_by_path.has_quotes,
        )
        delivery = parse_csv_lines(
            lines, feed, self.dialect, folder, string_literal(folder)
        )
        return replace(with_listed_files(delivery, files.rows), id_kind=LOAD_ORDER_IDS)

    def _folder(self, feed: Feed) -> str:
        """Return the feed's canonical folder path, so equivalent zone paths do not make loaded files appear new."""
        return SharedPath(self.spark, self.path).child(feed.name).absolute()
