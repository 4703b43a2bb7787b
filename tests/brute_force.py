"""Row-by-row reference implementations of the jobs that cannot be expressed in SQL."""

import re
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tallyhouse import schemas
from tests.support import read_stored_rows

SALE_TAGS = ("date", "cust", "prod", "qty", "amount", "country", "repID")


def _int64_or_none(number):
    return number if -(2**63) <= number < 2**63 else None


def to_date(text):
    match = re.fullmatch(r" *(\d\d?)/(\d\d?)/(\d{4})\s*", text or "", re.ASCII)
    try:
        return match and date(int(match[3]), int(match[1]), int(match[2]))
    except ValueError:
        return None


def to_measure(text):
    if not re.fullmatch(
        r"\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*", text or "", re.ASCII
    ):
        return None
    number = Decimal(text)
    return _int64_or_none(int(number)) if number.copy_abs() < 2**64 else None


def parse_key(text, pattern=r"\s*(\d+)\s*"):
    match = re.fullmatch(pattern, text or "", re.ASCII)
    return match and _int64_or_none(int(match[1]))


def parse_root(text):
    try:
        return minidom.parseString(text).documentElement
    except ExpatError:
        return None


def children(node, tag=None):
    elements = [
        child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE
    ]
    return [element for element in elements if tag in (None, element.tagName)]


def walk(node):
    yield node
    for child in children(node):
        yield from walk(child)


def text_in(node):
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(text_in, node.childNodes))


def get_first_texts(node, tags):
    return tuple(next(map(text_in, children(node, tag)), None) for tag in tags)


def read_sales_files(data_dir):
    return sorted(
        (name, arrived_at, text)
        for name, arrived_at, text in read_stored_rows(data_dir, schemas.TXN_FILES)
        if re.search(r"pharmaSalesTxn.*\.xml", name) and "/" not in name
    )


def parse_sales_roots(data_dir):
    roots = [(name, parse_root(text)) for name, _, text in read_sales_files(data_dir)]
    return [(name, root) for name, root in roots if root is not None]


def scan_txn_xml(data_dir):
    return [
        (name, position, *get_first_texts(node, SALE_TAGS))
        for name, root in parse_sales_roots(data_dir)
        for position, node in enumerate(children(root, "salestxn"), 1)
    ]


def scan_reps_xml(data_dir):
    texts = {
        name: text for name, _, text in read_stored_rows(data_dir, schemas.REP_FILES)
    }
    return [
        (
            position,
            node.getAttribute("rID") if node.hasAttribute("rID") else None,
            *get_first_texts(node, ("firstName", "lastName", "territory")),
        )
        for position, node in enumerate(
            children(parse_root(texts["pharmaReps.xml"]), "rep"), 1
        )
    ]


def xml_record_count(data_dir):
    for name, _, text in read_sales_files(data_dir):
        if (root := parse_root(text)) is None:
            yield name, "malformed", None, None
            continue
        child_count = len(children(root))
        record_count = len(children(root, "salestxn"))
        status = (
            "empty"
            if child_count == 0
            else "ok" if child_count == record_count else "unexpected_tag"
        )
        yield name, status, child_count, record_count


def xml_descendants(data_dir):
    for name, root in parse_sales_roots(data_dir):
        for tag in ("prod", "cust"):
            texts = [
                text_in(node)
                for node in walk(root)
                if node.tagName == tag and text_in(node)
            ]
            yield from ((name, tag, seq, text) for seq, text in enumerate(texts, 1))


def xml_sibling_lookup(data_dir):
    country_nodes = defaultdict(list)
    for name, root in parse_sales_roots(data_dir):
        for node in walk(root):
            if node.tagName == "cust" and text_in(node):
                sibling = node.nextSibling
                while sibling is not None and sibling.nodeName != "country":
                    sibling = sibling.nextSibling
                country_nodes[name, text_in(node)].append(sibling)
    for key, siblings in country_nodes.items():
        countries = [text_in(sibling) for sibling in siblings if sibling is not None]
        yield *key, countries[0] if countries else None, len(siblings), len(countries)


def xml_structure_profile(data_dir):
    occurrences_by_path = defaultdict(list)

    def visit(name, node, path):
        path = f"{path}/{node.tagName}"
        occurrences_by_path[path].append((name, node.parentNode))
        for attribute in node.attributes.keys():
            occurrences_by_path[f"{path}/@{attribute}"].append((name, node))
        for child in children(node):
            visit(name, child, path)

    for name, root in parse_sales_roots(data_dir):
        visit(name, root, "")
    for path, occurrences in occurrences_by_path.items():
        yield path, len(occurrences), len({name for name, _ in occurrences}), max(
            Counter(occurrences).values()
        )


def resent_files(data_dir):
    records_by_file = defaultdict(tuple)
    originals = {}
    for name, _, *fields in scan_txn_xml(data_dir):
        records_by_file[name] += (tuple(field or "" for field in fields),)
    for name, _, text in sorted(read_sales_files(data_dir), key=lambda file: file[1]):
        original_name, original_text = originals.setdefault(
            records_by_file[name], (name, text)
        )
        if records_by_file[name] and original_name != name:
            yield name, original_name, len(records_by_file[name]), text == original_text


def build_reps(data_dir):
    reps_by_id = {}
    for _, raw_id, *details in scan_reps_xml(data_dir):
        if (rep_id := parse_key(raw_id, r"r?(\d+)")) is not None and all(details):
            reps_by_id.setdefault(rep_id, (rep_id, *details))
    return list(reps_by_id.values())


def upsert_reps(data_dir):
    merged = {
        rep[0]: (*rep, "retained") for rep in read_stored_rows(data_dir, schemas.REPS)
    }
    for rep in build_reps(data_dir):
        existing = merged.get(rep[0])
        outcome = (
            "inserted"
            if existing is None
            else "unchanged" if existing[:-1] == rep else "updated"
        )
        merged[rep[0]] = (*rep, outcome)
    return merged.values()


def relabel_rep_facts(data_dir):
    totals = defaultdict(lambda: [0, 0])
    for version, reps in enumerate(
        [read_stored_rows(data_dir, schemas.REPS), upsert_reps(data_dir)]
    ):
        territories = {rep[0]: rep[3] for rep in reps}
        for *_, rep_id, txn_date, _, amount in read_stored_rows(
            data_dir, schemas.SALES
        ):
            totals[txn_date.year, territories.get(rep_id)][version] += amount
    return [(*key, *amounts) for key, amounts in totals.items()]


def check_unique(data_dir):
    keys = [
        (f"{table.name}.{column}", str(row[table.columns.index(column)]))
        for table in (schemas.PRODUCTS, schemas.CUSTOMERS, schemas.REPS, schemas.SALES)
        for row in read_stored_rows(data_dir, table)
        for column in table.unique
    ]
    records = read_stored_rows(data_dir, schemas.TXN_RECORDS)
    keys += [
        ("txn_records.position", f"{name}#{position}") for name, position, *_ in records
    ]
    roster_ids = [
        parse_key(raw_id, r"r?(\d+)") for _, raw_id, *_ in scan_reps_xml(data_dir)
    ]
    keys += [("roster.rep_id", str(key)) for key in roster_ids if key is not None]
    return [(*key, count) for key, count in Counter(keys).items() if count > 1]


def read_valid_sales(data_dir):
    """Return valid records by file as (position, rep_id, txn_date, qty, amount, prod, cust, country)."""
    return _group_valid_by_file(scan_txn_xml(data_dir))


def _group_valid_by_file(records):
    sales_by_file = defaultdict(list)
    for name, position, txn_date, cust, prod, qty, amount, country, rep_id in records:
        parsed = (
            parse_key(rep_id),
            to_date(txn_date),
            to_measure(qty),
            to_measure(amount),
        )
        if cust and prod and None not in parsed:
            sales_by_file[name].append((position, *parsed, prod, cust, country))
    return sales_by_file


class ReferenceTables:
    """In-memory products, customers and sales, loaded incrementally from an empty or stored state."""

    def __init__(self, data_dir=None):
        products, customers, self.sales = (
            read_stored_rows(data_dir, table) if data_dir else []
            for table in (schemas.PRODUCTS, schemas.CUSTOMERS, schemas.SALES)
        )
        self.products = {name: key for key, name in products}
        self.customers = {name: key for key, name, _ in customers}
        self.countries = {name: country for _, name, country in customers}

    def load(self, sales_by_file):
        """Load the files in order and return (file name, position, denormalized sale) per loaded record."""
        txn_id = max((sale[0] for sale in self.sales), default=0)
        loaded = []
        for name, sales in sales_by_file.items():
            for *_, cust, country in sales:
                if country:
                    self.countries.setdefault(cust, country)
            for position, *parsed, prod, cust, _ in sales:
                if cust in self.countries:
                    for keys, natural_key in (self.products, prod), (
                        self.customers,
                        cust,
                    ):
                        keys[natural_key] = (
                            keys.get(natural_key) or max(keys.values(), default=0) + 1
                        )
                    sale = (
                        txn_id := txn_id + 1,
                        self.products[prod],
                        self.customers[cust],
                        *parsed,
                    )
                    self.sales.append(sale)
                    loaded.append(
                        (name, position, (*sale, prod, cust, self.countries[cust]))
                    )
        return loaded


def _load_file_by_file(data_dir):
    return [
        (name, sale)
        for name, _, sale in ReferenceTables().load(read_valid_sales(data_dir))
    ]


def load_xml_to_tables(data_dir):
    return [sale for _, sale in _load_file_by_file(data_dir)]


def resume_stopped_load(data_dir):
    loaded = _load_file_by_file(data_dir)
    for name, status, _, record_count in xml_record_count(data_dir):
        sales = [sale for source_file, sale in loaded if source_file == name]
        txn_id_range = (sales[0][0], sales[-1][0]) if sales else (None, None)
        if status != "malformed":
            yield name, record_count, len(sales), *txn_id_range, sum(
                sale[6] for sale in sales
            )


def xml_to_top_reps(data_dir):
    rep_details = {rep[0]: rep[1:] for rep in build_reps(data_dir)}
    totals_by_year = defaultdict(Counter)
    for _, _, _, rep_id, txn_date, _, amount, *_ in load_xml_to_tables(data_dir):
        totals_by_year[txn_date.year][rep_id] += amount
    for year, totals in totals_by_year.items():
        top_reps = sorted((-total, rep_id) for rep_id, total in totals.items())[:5]
        for rank, (_, rep_id) in enumerate(top_reps, 1):
            yield year, rank, rep_id, *rep_details.get(rep_id, [None] * 3), totals[
                rep_id
            ]


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def _within_one_edit(shorter, longer):
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def customer_name_clusters(data_dir):
    customers = read_stored_rows(data_dir, schemas.CUSTOMERS)
    names = {key: name for key, name, _ in customers}
    normalized = {
        key: re.sub(" +", " ", name.lower().strip(" ")) for key, name in names.items()
    }
    edges = [
        (a, b)
        for a, _, a_country in customers
        for b, _, b_country in customers
        if a_country == b_country and _within_one_edit(normalized[a], normalized[b])
    ]
    clusters = find_connected_components(names, edges)
    return [
        (key, min(cluster), names[min(cluster)], len(cluster))
        for key, cluster in clusters.items()
    ]


def _read_staged_records(data_dir):
    records = read_stored_rows(data_dir, schemas.TXN_RECORDS)
    return dict(
        sorted({record[:2]: record[:2] + record[3:] for record in records}.items())
    )


def _group_by_month(sales, *key_indices):
    """Group sales by year, month and the fields at ``key_indices``."""
    groups = defaultdict(list)
    for sale in sales:
        groups[
            sale[4].year, sale[4].month, *(sale[index] for index in key_indices)
        ].append(sale)
    return groups


def _sum_amounts(sales):
    return sum(sale[6] for sale in sales)


def _format_quarter(month):
    return f"Q{(month + 2) // 3}"


def update_warehouse(data_dir):
    tables = ReferenceTables(data_dir)
    tables.load(_group_valid_by_file(_read_staged_records(data_dir).values()))
    product_names = {key: name for name, key in tables.products.items()}
    regions = {key: tables.countries[name] for name, key in tables.customers.items()}
    reps = {rep[0]: rep[1:4] for rep in upsert_reps(data_dir)}
    for table, key_index in ("product_facts", 2), ("rep_facts", 3):
        for (year, month, prod_id, key), sales in _group_by_month(
            tables.sales, 1, key_index
        ).items():
            dims = prod_id, regions.get(key), *[None] * 4
            if table == "rep_facts":
                dims = None, None, key, *reps.get(key, [None] * 3)
            yield table, *dims, year, _format_quarter(month), month, product_names.get(
                prod_id
            ), _sum_amounts(sales)


def apply_corrections(data_dir):
    tables = ReferenceTables(data_dir)
    pending = _read_staged_records(data_dir)
    for name, position, _ in tables.load(_group_valid_by_file(pending.values())):
        del pending[name, position]
    corrections = read_stored_rows(data_dir, schemas.TXN_CORRECTIONS)
    for _, name, position, _, *fields in sorted(
        corrections, key=lambda row: (row[3], row[0])
    ):
        if (name, position) in pending and _group_valid_by_file(
            [(name, position, *fields)]
        ):
            pending[name, position] = (name, position, *fields)
    return [
        (*record_key, *sale)
        for *record_key, sale in tables.load(_group_valid_by_file(pending.values()))
    ]


def merge_customer_keys(data_dir):
    canonical_ids = {
        key: canonical_id for key, canonical_id, *_ in customer_name_clusters(data_dir)
    }
    product_names = dict(read_stored_rows(data_dir, schemas.PRODUCTS))
    regions = {
        key: country
        for key, _, country in read_stored_rows(data_dir, schemas.CUSTOMERS)
    }
    sales = [
        (*sale, canonical_ids.get(sale[2], sale[2]))
        for sale in read_stored_rows(data_dir, schemas.SALES)
    ]
    for (year, month, prod_id, key), group in _group_by_month(sales, 1, 7).items():
        labels = _format_quarter(month), product_names.get(prod_id), regions.get(key)
        yield prod_id, key, year, month, *labels, _sum_amounts(group), sum(
            sale[2] != key for sale in group
        )


def unload_resent_files(data_dir):
    resent_names = {name for name, *_ in resent_files(data_dir)}
    loaded = [
        (*sale, name in resent_names) for name, sale in _load_file_by_file(data_dir)
    ]
    for (year, month, prod), sales in _group_by_month(loaded, 7).items():
        removed, remaining = (
            [sale for sale in sales if sale[-1] == is_resent]
            for is_resent in (True, False)
        )
        fact_stats = [
            stat
            for index in (2, 3)
            for stat in (
                len(_group_by_month(remaining, index)),
                _sum_amounts(remaining),
            )
        ]
        max_txn_id = max((sale[0] for sale in remaining), default=None)
        yield prod, year, month, len(removed), _sum_amounts(removed), len(
            remaining
        ), max_txn_id, *fact_stats


def recover_skipped_records(data_dir):
    for name, _, text in read_sales_files(data_dir):
        root, reason = parse_root(text), "unexpected_tag"
        if root is None and (root_match := re.search(r"<([^?!][^\s>]*)", text)):
            tag_ends = (match.end() for match in reversed(list(re.finditer(">", text))))
            candidate_roots = (
                parse_root(f"{text[:end]}</{root_match[1]}>") for end in tag_ends
            )
            root = next(filter(None, candidate_roots), None)
            reason = "malformed"
        for position, node in enumerate(children(root) if root else [], 1):
            if reason == "malformed" or node.tagName != "salestxn":
                yield name, position, node.tagName, reason, *get_first_texts(
                    node, SALE_TAGS
                )
