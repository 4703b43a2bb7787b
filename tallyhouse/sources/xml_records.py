"""Read sales and roster XML into rows of raw text, with each record's source file and position."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.xml_documents import (
    ExtractionSpec,
    renumber_across_chunks,
    extract,
)
from tallyhouse.sources.xml_parsing import UNRESOLVED_MARKER, text_of


@dataclass(frozen=True)
class RecordLayout:
    """The fixed schema of a record: its tag, and the child or attribute mapped to each column.

    If ``tag`` is None, every child of the root is a record.
    """

    tag: str | None
    children: Mapping[str, str] = field(default_factory=dict)
    attributes: Mapping[str, str] = field(default_factory=dict)


# Element and attribute names used by the source feed.
SALE_LAYOUT = RecordLayout(
    "salestxn",
    children={
        "txn_date": "date",
        "cust": "cust",
        "prod": "prod",
        "qty": "qty",
        "amount": "amount",
        "country": "country",
        "rep_id": "repID",
    },
)
REP_LAYOUT = RecordLayout(
    "rep",
    children={
        "first_name": "firstName",
        "last_name": "lastName",
        "territory": "territory",
    },
    attributes={"rid": "rID"},
)

_FILE_STATUS_EXPR = """
    CASE WHEN fault IS NOT NULL THEN 'malformed'
         WHEN child_count = 0 THEN 'empty'
         WHEN child_count <> record_count THEN 'unexpected_tag'
         ELSE 'ok' END AS status
"""
IS_FAULTY_FILE = "status IN ('malformed', 'unexpected_tag')"


@dataclass(frozen=True)
class RecordScan:
    """The result of scanning XML files: their records, and a summary row per file."""

    rows: DataFrame

    @property
    def records(self) -> DataFrame:
        """``src_file``, ``src_pos`` and the layout's columns: null if absent, '' if empty."""
        return self.entries.drop("tag", "unresolved")

    @property
    def entries(self) -> DataFrame:
        """The records plus ``tag`` and ``unresolved`` (the first field with an unresolved entity)."""
        return self.rows.filter("src_pos IS NOT NULL").drop(
            "fault", "child_count", "record_count"
        )

    @property
    def files(self) -> DataFrame:
        """Each file's ``status``, parse error, root child count and record count."""
        summaries_df = self.rows.filter("src_pos IS NULL")
        return summaries_df.selectExpr(
            "src_file", _FILE_STATUS_EXPR, "fault", "child_count", "record_count"
        )

    @property
    def faulty_files(self) -> DataFrame:
        """Files with malformed XML or unexpected tags, where a load would silently drop data."""
        return self.files.filter(IS_FAULTY_FILE)


def scan_records(
    files_df: DataFrame,
    layout: RecordLayout = SALE_LAYOUT,
    refine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    salvage: bool = False,
) -> RecordScan:
    """Read the root's children that match the layout's tag, keeping the first of repeated fields.

    Files are parsed eagerly and only once, however often the result is read. See
    ``ExtractionSpec`` for ``refine`` and ``salvage``. A salvaged file is listed twice: once as
    malformed and once with the counts of the recovered data.
    """
    tag, children = layout.tag, dict(layout.children)
    attributes = list(layout.attributes.values())
    string_columns = dict.fromkeys(
        [*layout.attributes, *children, "tag", "unresolved"], "STRING"
    )

    def find_unresolved_column(record: Element) -> str | None:
        fields = {column: record.find(child) for column, child in children.items()}
        unresolved_cols = (
            c
            for c, elem in fields.items()
            if elem is not None and UNRESOLVED_MARKER in elem.attrib
        )
        return next(unresolved_cols, None)

    def extract_rows(root: Element) -> Iterator[tuple]:
        records = [child for child in root if tag in (child.tag, None)]
        has_unresolved = UNRESOLVED_MARKER in root.attrib
        yield len(root), len(records), None, *(None for _ in string_columns)
        for position, record in enumerate(records if children or attributes else (), 1):
            fields = *map(record.get, attributes), *map(
                text_of, map(record.find, children.values())
            )
            yield None, None, position, *fields, record.tag, (
                find_unresolved_column(record) if has_unresolved else None
            )

    columns = (
        dict.fromkeys(["child_count", "record_count", "src_pos"], "BIGINT")
        | string_columns
    )
    spec = ExtractionSpec(
        extract_rows, columns, _merge_chunks, refine=refine, salvage=salvage
    )
    return RecordScan(extract(files_df, spec).drop("piece"))


def _merge_chunks(rows: DataFrame) -> DataFrame:
    summaries_df = (
        rows.filter("src_pos IS NULL")
        .groupBy("src_file", "fault")
        .agg(
            F.sum("child_count").alias("child_count"),
            F.sum("record_count").alias("record_count"),
        )
    )
    records_df = renumber_across_chunks(rows.filter("src_pos IS NOT NULL"), "src_pos")
    return records_df.unionByName(summaries_df, allowMissingColumns=True)
