"""Search XML documents at any depth, including fields that a load does not read.

Each public function takes a DataFrame of files and skips malformed documents.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.xml_documents import (
    ExtractionSpec,
    renumber_across_chunks,
    extract,
)
from tallyhouse.sources.xml_parsing import UNRESOLVED_MARKER, text_of


def extract_descendant_texts(files: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Extract the non-empty text of elements matching ``tags``, numbered by ``seq`` per file and tag."""

    def extract_rows(root: Element) -> Iterator[tuple]:
        for tag in tags:
            texts = filter(None, map(text_of, root.iter(tag)))
            yield from ((tag, seq, text) for seq, text in enumerate(texts, 1))

    def merge_chunks(rows: DataFrame) -> DataFrame:
        return renumber_across_chunks(rows, "seq", "tag")

    columns = {"tag": "STRING", "seq": "BIGINT", "element_text": "STRING"}
    rows = extract(
        files, ExtractionSpec(extract_rows, columns, merge_chunks, whole_roots=tags)
    )
    return rows.filter("fault IS NULL").select("src_file", *columns)


def lookup_sibling_values(files: DataFrame, name_tag: str, value_tag: str) -> DataFrame:
    """Match the text of each ``name_tag`` element to its nearest following ``value_tag`` sibling.

    Returns one row per file and name, with the value from the name's first matched occurrence.
    """

    def extract_rows(root: Element) -> Iterator[tuple]:
        matches = {}
        for parent in filter(len, root.iter()):
            value = None
            for child in reversed(parent):
                if child.tag == name_tag:
                    matches[child] = value
                elif child.tag == value_tag:
                    value = text_of(child)
        root_children = set(root)
        for position, element in enumerate(root.iter(name_tag)):
            if name := text_of(element):
                yield name, matches.get(element), position, int(
                    element in root_children
                )
        yield None, text_of(root.find(value_tag)), None, None

    columns = {
        "name": "STRING",
        "value": "STRING",
        "place": "BIGINT",
        "under_root": "BIGINT",
    }
    spec = ExtractionSpec(
        extract_rows, columns, _match_across_chunks, whole_roots=[name_tag]
    )
    first_value_expr = (
        "min_by(value, struct(piece, place)) FILTER (WHERE value IS NOT NULL)"
    )
    return (
        extract(files, spec)
        .filter("name IS NOT NULL")
        .groupBy("src_file", F.col("name").alias(name_tag))
        .agg(
            F.expr(first_value_expr).alias(value_tag),
            F.expr("count(*) AS mention_count"),
            F.expr("count(value) AS match_count"),
        )
    )


def _match_across_chunks(rows: DataFrame) -> DataFrame:
    """Fill in values for names directly under the root whose matching sibling is in a later chunk.

    Each chunk emits a sentinel row with a null name and the first value directly under its root.
    """
    later_chunks_window = Window.partitionBy("src_file").orderBy(F.desc("piece"))
    later_chunks_window = later_chunks_window.rowsBetween(Window.unboundedPreceding, -1)
    next_values = rows.filter("name IS NULL").select(
        "src_file",
        "piece",
        F.last("value", ignorenulls=True).over(later_chunks_window).alias("next_value"),
    )
    matched = lookup(rows, stage(next_values, "xml-offers"), ["src_file", "piece"])
    value = F.expr("coalesce(value, IF(under_root = 1, next_value, NULL))")
    return matched.withColumn("value", value).drop("next_value")


def profile_structure(files: DataFrame) -> DataFrame:
    """Return the total count, file count and maximum per parent of each element or attribute path."""
    columns = {
        "xml_path": "STRING",
        "depth": "BIGINT",
        "total": "BIGINT",
        "most": "BIGINT",
    }
    return (
        extract(files, ExtractionSpec(_count_paths, columns, _merge_path_counts))
        .filter("fault IS NULL")
        .groupBy("xml_path")
        .agg(
            F.expr("sum(total) AS occurrences"),
            F.expr("count(*) AS file_count"),
            F.expr("max(most) AS max_per_parent"),
        )
    )


def _count_paths(root: Element) -> Iterator[tuple]:
    stack = [(f"/{root.tag}", 0, [root], 1)]
    while stack:
        path, depth, elements, max_per_parent = stack.pop()
        yield path, depth, len(elements), max_per_parent
        attribute_counts = Counter(
            name for element in elements for name in element.keys()
        )
        del attribute_counts[UNRESOLVED_MARKER]
        yield from (
            (f"{path}/@{name}", depth, total, 1)
            for name, total in attribute_counts.items()
        )

        children: dict[str, list[Element]] = {}
        tag_sequences = set()
        for parent in filter(len, elements):
            tag_sequences.add(tuple(child.tag for child in parent))
            for child in parent:
                children.setdefault(child.tag, []).append(child)
        max_tag_counts = Counter()
        for tag_sequence in tag_sequences:
            max_tag_counts |= Counter(tag_sequence)
        stack += [
            (f"{path}/{tag}", depth + 1, children[tag], max_tag_counts[tag])
            for tag in children
        ]


def _merge_path_counts(rows: DataFrame) -> DataFrame:
    """Merge per-chunk path counts into per-file counts.

    Every chunk repeats the root (depth 0), while its children (depth 1) are split across chunks.
    """
    return rows.groupBy("src_file", "fault", "xml_path", "depth").agg(
        F.expr("IF(depth = 0, 1, sum(total))").alias("total"),
        F.expr(
            "IF(depth = 1 AND NOT contains(xml_path, '@'), sum(most), max(most))"
        ).alias("most"),
    )
