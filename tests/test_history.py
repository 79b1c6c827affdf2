"""Rep history merged year by year, and rep identities against a brute-force union-find."""

import datetime as dt

from salesyard.operators.history import RepHistoryTable, rep_history, rep_periods, resolve_rep_identities
from salesyard.operators.landing import EXPORTS, land
from salesyard.plans import jobs
from salesyard.schemas import ORDER_FIELDS


def test_history_year_by_year_equals_all_at_once(spark, tiny, warehouse):
    table = RepHistoryTable(warehouse)
    for e in EXPORTS:
        table.merge(land(jobs.export_lines(spark, tiny, e.table), e))
    stepwise = sorted(map(tuple, table.rows().collect()), key=repr)
    at_once = sorted(map(tuple, rep_history(jobs.landed_rows(spark, tiny)).collect()), key=repr)
    assert stepwise == at_once
    table.merge(land(jobs.export_lines(spark, tiny, "tab_orders"), EXPORTS[1]))
    assert sorted(map(tuple, table.rows().collect()), key=repr) == stepwise
    current = [r for r in stepwise if r[-1]]
    assert len(current) == len({r[0] for r in stepwise})


def _union_find(records):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for rid, ssn in records:
        if rid is not None:
            find(("id", rid))
        if rid is not None and ssn is not None:
            parent[find(("id", rid))] = find(("ssn", ssn))
    groups = {}
    for rid, _ in records:
        if rid is not None:
            groups.setdefault(find(("id", rid)), set()).add(rid)
    out = {}
    for root, ids in groups.items():
        n_records = sum(
            1 for rid, ssn in records
            if (rid is not None and find(("id", rid)) == root) or (rid is None and ssn is not None and find(("ssn", ssn)) == root)
        )
        for rid in ids:
            out[rid] = (min(ids), len(ids), n_records)
    return out


def test_identity_resolution_matches_union_find(spark):
    # A chain a-1-b-2-c links three ids; d is alone; a NULL-id record links nothing new.
    records = [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("d", 3), (None, 3), (None, 9), ("e", None), ("a", None)]
    reps = spark.createDataFrame(records, "sales_rep_id string, sales_rep_ssn long")
    got = {r["sales_rep_id"]: (r["entity_id"], r["group_ids"], r["group_records"]) for r in resolve_rep_identities(reps).collect()}
    assert got == _union_find(records)


def test_identity_resolution_on_delivered_reps(spark, tiny):
    from salesyard.operators.extract import extract_sales_reps

    reps = extract_sales_reps(jobs.landed_rows(spark, tiny))
    records = [(r["sales_rep_id"], r["sales_rep_ssn"]) for r in reps.collect()]
    got = {r["sales_rep_id"]: (r["entity_id"], r["group_ids"], r["group_records"]) for r in resolve_rep_identities(reps).collect()}
    assert got == _union_find(records)


def _landed(spark, records):
    """Landed rows of one rep from (submission time, city)."""
    rows = []
    for t, city in records:
        fields = dict.fromkeys(ORDER_FIELDS) | {"sales_rep_id": "r1", "submitted_at": str(t), "sales_rep_city": city}
        rows.append((*fields.values(), "f", dt.datetime(2020, 1, 1)))
    schema = ", ".join(f"{n} string" for n in ORDER_FIELDS) + ", ingest_file_name string, ingested_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_history_closes_versions(spark):
    landed = _landed(spark, [(100, "A"), (200, "B"), (300, "A")])
    hist = sorted(rep_history(landed).collect(), key=lambda r: r["valid_from"])
    assert [r["sales_rep_city"] for r in hist] == ["A", "B"]
    assert hist[0]["valid_to"] == hist[1]["valid_from"] and hist[1]["valid_to"] is None
    assert [r["is_current"] for r in hist] == [False, True]


def test_a_version_that_recurs_has_a_period_each_time(spark):
    day = 86400
    landed = _landed(spark, [(100, "A"), (200, "A"), (300, "B"), (day, "B"), (day + 5, "A"), (day + 5, "A"), (3 * day, "A"), (3 * day, None), (4 * day, None)])
    found = rep_periods(landed).selectExpr("sales_rep_city", "unix_seconds(valid_from)", "unix_seconds(valid_to)").collect()
    assert sorted(map(tuple, found), key=lambda x: x[1]) == [("A", 100, 300), ("B", 300, day + 5), ("A", day + 5, 4 * day), (None, 4 * day, None)]


def test_long_chains_of_linked_ids_are_one_person(spark):
    from salesyard.operators.history import resolve_rep_identities

    links = [(f"r{i:02}", n) for i in range(60) for n in (i, i + 1)]
    rows = resolve_rep_identities(spark.createDataFrame(links, "sales_rep_id string, sales_rep_ssn long")).collect()
    assert {(r["entity_id"], r["group_ids"], r["group_records"]) for r in rows} == {("r00", 60, 120)}
