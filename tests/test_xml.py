"""Tests for reading XML from disk and splitting large documents into chunks.

The malformed and malicious documents here are synthetic test data.
"""

from dataclasses import replace
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.operators.feed_audits import build_load_manifest, find_resent_files
from tallyhouse.operators.xml_search import extract_descendant_texts, profile_structure
from tallyhouse.plans import load, quarantine
from tallyhouse.schemas import REJECTED_FILES, REJECTED_RECORDS, SALES
from tallyhouse.sources.drop_folder import (
    WHOLE_FILE_BYTES_SETTING,
    read_drop_folder,
    filter_sales_files,
    stream_drop_folder,
)
from tallyhouse.sources.xml_cutting import GUESS_BYTES, LargeDocument
from tallyhouse.sources.xml_documents import (
    CHUNK_BYTES_SETTING,
    ExtractionSpec,
    extract,
)
from tallyhouse.sources.xml_parsing import (
    MalformedDocument,
    intact_part,
    parse_document,
    text_of,
)
from tallyhouse.sources.xml_records import SALE_LAYOUT, scan_records
from tallyhouse.streaming.ingest import ingest_files
from tests import brute_force
from tests.support import (
    make_xml_document,
    make_files_df,
    sort_rows,
    rows,
    make_sale_xml,
    write_files,
)


def test_manifest_lists_files_in_bytewise_order_and_skips_subfolders(spark, tmp_path):
    sizes = {
        "old_pharmaSalesTxn-1.xml": 3,
        "pharmaSalesTxn a+b %41 é.xml.bak": 4,
        "pharmaSalesTxn c+d %42 é.xml": 0,
        "pharmaSalesTxn-10.xml": 0,
        "pharmaSalesTxn-2.xml": 5,
    }
    excluded_files = dict.fromkeys(
        ["notes.xml", "pharmaSalesTxn-3.XML", "day=1/pharmaSalesTxn-4.xml"], "x"
    )
    contents = {name: "x" * size for name, size in sizes.items()} | excluded_files
    files_df = read_drop_folder(spark, write_files(tmp_path / "drop folder", contents))

    assert rows(build_load_manifest(files_df)) == [
        (name, order, size) for order, (name, size) in enumerate(sizes.items(), 1)
    ]
    assert rows(build_load_manifest(files_df, r"^notes"), "src_file") == [
        ("notes.xml",)
    ]


@pytest.mark.parametrize("piece_bytes", ["200", "1000000"])
def test_files_are_decoded_with_declared_encoding(
    spark, configure, tmp_path, piece_bytes
):
    configure({CHUNK_BYTES_SETTING: piece_bytes})
    body = make_xml_document(*[make_sale_xml(cust="Zénith €")] * 3)
    valid_files = {
        f"pharmaSalesTxn-{encoding}.xml": f'<?xml version="1.0" encoding="{encoding}"?>{body}'.encode(
            encoding
        )
        for encoding in ("utf-8", "utf-16", "windows-1252")
    }
    malformed_files = {
        "pharmaSalesTxn-empty.xml": b"",
        "pharmaSalesTxn-undeclared.xml": body.encode("windows-1252"),
        "pharmaSalesTxn-unknown.xml": f'<?xml version="1.0" encoding="no-such"?>{body}',
    }
    folder = write_files(tmp_path, valid_files | malformed_files)
    scan = scan_records(filter_sales_files(read_drop_folder(spark, folder)))

    assert rows(scan.records, "src_file", "src_pos", "cust") == [
        (name, position, "Zénith €")
        for name in sorted(valid_files)
        for position in (1, 2, 3)
    ]
    assert rows(scan.faulty_files, "src_file", "status") == [
        (name, "malformed") for name in malformed_files
    ]


def test_blocks_external_entities_and_exponential_entity_expansion(spark, tmp_path):
    write_files(
        tmp_path, {"outside.txt": "leaked", "outside.dtd": '<!ENTITY x "leaked">'}
    )
    body = make_xml_document(make_sale_xml().replace("Acme", "&x;"))
    nested_entities = "".join(f'<!ENTITY e{n + 1} "&e{n};&e{n};">' for n in range(40))
    documents = {
        "bomb": f'<!DOCTYPE txns [<!ENTITY e0 "ha">{nested_entities}<!ENTITY x "&e40;">]>{body}',
        "dtd": f'<!DOCTYPE txns SYSTEM "{tmp_path.as_uri()}/outside.dtd">{body}',
        "entity": f'<!DOCTYPE txns [<!ENTITY x SYSTEM "{tmp_path.as_uri()}/outside.txt">]>{body}',
    }
    scan = scan_records(make_files_df(spark, documents))
    assert rows(scan.entries, "cust", "unresolved") == [("", "cust")] * 2
    assert rows(scan.files, "src_file", "status") == [
        *zip(documents, ["malformed", "ok", "ok"])
    ]


def test_missing_dtd_rejects_only_records_with_unresolved_fields(spark, store):
    entity_in_note = make_sale_xml(qty="1").replace(
        "<cust>", "<note>a&nbsp;b</note><cust>"
    )
    entity_in_cust = make_sale_xml(qty="2").replace("Acme", "<b>Caf&eacute;</b> Nord")
    xml = '<!DOCTYPE txns SYSTEM "missing.dtd">' + make_xml_document(
        entity_in_note, entity_in_cust, make_sale_xml(qty="3")
    )
    files_df = make_files_df(spark, {"pharmaSalesTxn-1.xml": xml})
    load.load_new_files(files_df, store)

    assert rows(quarantine.retry_rejected(store)) == []
    assert rows(store.read(SALES), "qty") == [(1,), (3,)]
    assert rows(store.read(REJECTED_RECORDS), "cust", "reason") == [
        ("Caf Nord", "unresolved entity in cust")
    ]
    assert not [path for path, *_ in rows(profile_structure(files_df)) if "@" in path]


def test_record_tag_is_configurable(spark):
    files_df = make_files_df(
        spark,
        {
            "f": make_xml_document(
                make_sale_xml(qty="1"), make_sale_xml("sale", qty="2")
            )
        },
    )
    scan = scan_records(files_df, replace(SALE_LAYOUT, tag="sale"))
    assert rows(scan.records, "src_pos", "qty") == [(1, "2")]
    assert rows(scan.faulty_files) == [("f", "unexpected_tag", None, 2, 1)]
    any_tag_scan = scan_records(files_df, replace(SALE_LAYOUT, tag=None))
    assert rows(any_tag_scan.records, "src_pos", "qty") == [(1, "1"), (2, "2")]


def test_large_document_is_parsed_in_chunks_and_preserves_record_order(
    spark, configure
):
    configure({CHUNK_BYTES_SETTING: "20000"})
    sales = [make_sale_xml(qty=str(n)) for n in range(1, 5001)]
    files_df = make_files_df(spark, {"big": make_xml_document("<header/>", *sales)})
    size_spec = ExtractionSpec(
        lambda root: [(len(root),)], {"size": "BIGINT"}, lambda chunks: chunks
    )

    chunk_sizes = [size for (size,) in rows(extract(files_df, size_spec), "size")]
    assert sum(chunk_sizes) == 1 + len(sales)
    assert max(chunk_sizes) < 150
    assert rows(scan_records(files_df).records, "src_pos", "qty") == [
        (n, str(n)) for n in range(1, 5001)
    ]


@pytest.fixture
def as_if_huge(configure):
    """Lower the size limits so files over 400 bytes cannot be read as a single value."""
    configure(
        {
            WHOLE_FILE_BYTES_SETTING: "400",
            "spark.sql.sources.binaryFile.maxLength": "400",
            CHUNK_BYTES_SETTING: "250",
        }
    )


def test_oversized_files_are_read_in_byte_ranges(
    spark, as_if_huge, awkward_dir, tmp_path
):
    documents = {
        name: text for name, _, text in brute_force.read_sales_files(awkward_dir)
    }
    documents["pharmaSalesTxn-dtd.xml"] = documents["pharmaSalesTxn-dtd.xml"].encode(
        "iso-8859-1"
    )
    scan = scan_records(
        read_drop_folder(spark, write_files(tmp_path / "a b+%", documents))
    )
    assert rows(scan.records) == sort_rows(brute_force.scan_txn_xml(awkward_dir))
    assert rows(scan.files.drop("fault")) == sort_rows(
        brute_force.xml_record_count(awkward_dir)
    )


def test_stream_ingests_oversized_files(spark, as_if_huge, store, tmp_path):
    documents = {
        "pharmaSalesTxn-1.xml": make_xml_document(make_sale_xml(qty="1")),
        "pharmaSalesTxn-2.xml": make_xml_document(
            *(make_sale_xml(qty=str(n)) for n in range(2, 50))
        ),
    }
    files_df = stream_drop_folder(spark, write_files(tmp_path / "drop", documents))
    ingest_files(files_df, store).awaitTermination()
    assert rows(store.read(SALES), "txn_id", "qty") == [(n, n) for n in range(1, 50)]


def test_hidden_and_empty_files_are_listed_loaded_and_streamed(spark, store, tmp_path):
    documents = {
        ".pharmaSalesTxn 1%.xml": make_xml_document(make_sale_xml(qty="1")),
        "_pharmaSalesTxn-2.xml": make_xml_document(make_sale_xml(qty="2")),
        "_pharmaSalesTxn-3.xml": "",
        "pharmaSalesTxn-4.xml": make_xml_document(make_sale_xml(qty="2")),
        "pharmaSalesTxn-5.xml": "",
    }
    folder = write_files(tmp_path / "drop", documents | {"_SUCCESS": ""})
    files_df = filter_sales_files(read_drop_folder(spark, folder))
    assert rows(build_load_manifest(files_df), "src_file") == [*zip(documents)]
    assert rows(find_resent_files(files_df), "same_text") == [(True,)]

    ingest_files(stream_drop_folder(spark, folder), store).awaitTermination()
    for loaded_store in store, load.load_folder(
        spark, folder, str(tmp_path / "loaded")
    ):
        assert rows(loaded_store.read(SALES), "txn_id", "qty") == [
            (1, 1),
            (2, 2),
            (3, 2),
        ]
        assert rows(loaded_store.read(REJECTED_FILES), "src_file") == [
            (name,) for name, text in documents.items() if not text
        ]


SALES_ELEMENTS = [make_sale_xml(qty=str(n), cust="Zénith 😀") for n in range(400)]
DECOY_SALES_XML = make_sale_xml() * (5 * GUESS_BYTES // len(make_sale_xml()))
HARD_TO_SPLIT_DOCUMENTS = {
    "comment": make_xml_document(
        *SALES_ELEMENTS, f"<!--{DECOY_SALES_XML}-->", *SALES_ELEMENTS
    ).encode(),
    "cdata": make_xml_document(
        *SALES_ELEMENTS, f"<![CDATA[{DECOY_SALES_XML}]]>", *SALES_ELEMENTS
    ).encode(),
    "prolog": f"<!--{DECOY_SALES_XML}-->{make_xml_document(*SALES_ELEMENTS * 8)}".encode(),
    "record": make_xml_document(
        *SALES_ELEMENTS, f"<batch>{DECOY_SALES_XML}</batch>", *SALES_ELEMENTS
    ).encode(),
    "notes first": make_xml_document(
        *["<note>n</note>"] * 400, *SALES_ELEMENTS * 2
    ).encode(),
    "utf-16": make_xml_document(*SALES_ELEMENTS * 2).encode("utf-16"),
    "utf-16-be": ("\ufeff" + make_xml_document(*SALES_ELEMENTS * 2, root="été")).encode(
        "utf-16-be"
    ),
}


@pytest.mark.parametrize("name", HARD_TO_SPLIT_DOCUMENTS)
def test_documents_are_split_when_boundary_heuristic_fails(name):
    boundaries, parse_error = LargeDocument(
        pa.BufferReader(HARD_TO_SPLIT_DOCUMENTS[name]), 10_001
    ).borders()
    assert not parse_error and len(boundaries) > 6
    assert (
        max(stop - start for start, stop in pairwise(boundaries))
        < len(DECOY_SALES_XML) + 11_000
    )


def test_whole_file_chunked_and_byte_range_reads_match(spark, configure, tmp_path):
    malformed_files = {
        "torn": HARD_TO_SPLIT_DOCUMENTS["comment"].replace(b"-->", b""),
        "cut": HARD_TO_SPLIT_DOCUMENTS["cdata"][:-9],
    }
    prod_root_files = dict.fromkeys(
        ["root", "root again"], make_xml_document(*SALES_ELEMENTS, root="prod")
    )
    folder = write_files(
        tmp_path, HARD_TO_SPLIT_DOCUMENTS | malformed_files | prod_root_files
    )
    results = []
    for chunk_bytes, whole_file_bytes in (
        (10**8, 10**8),
        (10_000, 10**8),
        (10_000, 1000),
    ):
        configure(
            {
                CHUNK_BYTES_SETTING: str(chunk_bytes),
                WHOLE_FILE_BYTES_SETTING: str(whole_file_bytes),
            }
        )
        files_df = read_drop_folder(spark, folder)
        scan, texts_df = scan_records(files_df), extract_descendant_texts(
            files_df, ["prod"]
        )
        results.append(
            [
                rows(df)
                for df in (
                    scan.files,
                    find_resent_files(files_df),
                    scan.records,
                    texts_df,
                )
            ]
        )

    assert results[0] == results[1] == results[2]
    summaries, resent_files, *_ = results[0]
    assert {name for name, status, *_ in summaries if status == "malformed"} == set(
        malformed_files
    )
    assert {same_text for *_, same_text in resent_files} == {False, True}


WELL_FORMED_FRAGMENTS = [
    "<r/>",
    "<r>é</r>",
    "<r><r/>x</r>",
    "<rr a='>'/>",
    "<o/>",
    "text",
    "&e;",
    "-->",
]
DECOY_FRAGMENTS = ["<!-- <r>1</r> <r> -->", "<![CDATA[<r></t>]]>", "<?p <r ?>"]
MALFORMED_FRAGMENTS = [
    "<r>",
    "</r>",
    "<!--",
    "&",
    "</t>",
    "</t><t>",
    "<r",
    "<![CDATA[",
    "]]>",
]


@settings(max_examples=1500)
@given(
    parts=st.lists(
        st.sampled_from(
            6 * (WELL_FORMED_FRAGMENTS + DECOY_FRAGMENTS) + MALFORMED_FRAGMENTS
        ),
        max_size=50,
    ),
    ending=st.sampled_from(["</t>", "</t >\n<!-- <r/> <r/> </t> -->", "", "</t><r/>"]),
    piece_bytes=st.integers(1, 90),
    guess_bytes=st.integers(1, 60),
)
def test_splitting_preserves_child_elements_and_parse_error(
    parts, ending, piece_bytes, guess_bytes
):
    prolog = '<!DOCTYPE t [<!ENTITY e "<r>e</r>">]><!--<r>--><t>'
    content = (prolog + "".join(parts) + ending).encode()
    try:
        root, expected_error = parse_document(content), ""
    except MalformedDocument as error:
        root, expected_error = intact_part(content), str(error)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tallyhouse.sources.xml_cutting.GUESS_BYTES", guess_bytes)
        document = LargeDocument(pa.BufferReader(content), piece_bytes)
        candidate_offsets = filter(
            None, map(document.guess, range(len(content) // piece_bytes + 1))
        )
        precomputed_ends = {
            start: document.sound_end(start) for start in candidate_offsets
        }
        for boundaries, parse_error in document.borders(), document.borders(
            precomputed_ends.get
        ):
            assert parse_error == expected_error
            parse = intact_part if parse_error else parse_document
            children = [
                child
                for byte_range in pairwise(boundaries)
                for child in parse(document.piece(*byte_range))
            ]
            assert [(c.tag, text_of(c)) for c in children] == [
                (c.tag, text_of(c)) for c in root
            ]
