"""Raw-file jobs agree with a line-by-line Python statement of the rules."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from popframe.plans import census
from tests import census_bruteforce as bf
from tests.compare import _norm, assert_same, rows_of_spark

TABLES = ["sf001", "odd_dir"]
INTEGER = re.compile(r"^[+-]?[0-9]+$")


@pytest.fixture(scope="module")
def brute(request):
    cache = {}

    def get(table_dir):
        if table_dir not in cache:
            files = bf.load(table_dir)
            fl = bf.flags(files)
            cache[table_dir] = (files, fl, bf.cleaned(files, fl))
        return cache[table_dir]

    return get


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("tables", TABLES + ["sf01"])
def test_file_repair_flags(spark, request, brute, tables):
    table_dir = request.getfixturevalue(tables)
    _, fl, _ = brute(table_dir)
    cols = ["source_id", "file_name", "landed_at", "has_total", "n_rows", "n_regions",
            "subtotal", "shifted", "month"]
    got = rows_of_spark(census.file_repair_flags(spark, table_dir).select(*cols))
    want = _sorted(tuple(f[c] for c in cols) for f in fl.values())
    assert_same(sorted(got, key=repr), want)


@pytest.mark.parametrize("tables", TABLES + ["sf01"])
def test_cleaned_rows(spark, request, brute, tables):
    table_dir = request.getfixturevalue(tables)
    _, _, rows = brute(table_dir)
    cols = ["source_id", "file_name", "line_no", "date", "region", "gender", "counts", "bad_key"]
    got = sorted(rows_of_spark(census.cleaned_wide(spark, table_dir).select(*cols)), key=repr)
    want = _sorted(tuple(r[c] for c in cols) for r in rows)
    assert_same(got, want)


@pytest.mark.parametrize("tables", TABLES)
def test_clean_monthly_files_is_long_form(spark, request, brute, tables):
    table_dir = request.getfixturevalue(tables)
    _, _, rows = brute(table_dir)
    long = census.clean_monthly_files(spark, table_dir)
    stats = long.agg(F.count(F.lit(1)), F.sum("population"), F.min("age"), F.max("age")).first()
    assert stats[0] == 101 * len(rows)
    assert stats[1] == sum(sum(r["counts"]) for r in rows)
    assert (stats[2], stats[3]) == (0, 100)


@pytest.mark.parametrize("tables", TABLES + ["sf01"])
def test_quarantine_bad_files(spark, request, brute, tables):
    table_dir = request.getfixturevalue(tables)
    files, fl, _ = brute(table_dir)
    got = sorted(rows_of_spark(census.quarantine_bad_files(spark, table_dir)), key=repr)
    want = _sorted(bf.quarantine(files, fl))
    assert_same(got, want)


@pytest.mark.parametrize("tables", TABLES)
def test_every_data_line_is_accounted_for(spark, request, tables):
    table_dir = request.getfixturevalue(tables)
    key = ["source_id", "file_name", "line_no"]
    q = census.quarantine_bad_files(spark, table_dir)
    c = census.cleaned_wide(spark, table_dir)
    assert q.groupBy(*key).count().where("count > 1").count() == 0
    only_bad_key_in_both = q.join(c, key, "inner").where(q.reason != "bad_key").count()
    assert only_bad_key_in_both == 0


@pytest.mark.parametrize("tables", TABLES)
def test_scan_monthly_csv(spark, request, brute, tables):
    table_dir = request.getfixturevalue(tables)
    files, fl, _ = brute(table_dir)
    want = []
    for key, lines in files.items():
        hw = fl[key]["header_width"]
        for n in sorted(lines):
            if n < 2:
                continue
            f = bf.split_line(lines[n]["line"])
            cells = f[2:] + [None] * max(hw - 2 - len(f[2:]), 0)
            want.append((key[0], key[1], n - 1, f[0] if f else None, f[1] if len(f) > 1 else None,
                         fl[key]["has_total"], cells))
    got = sorted(rows_of_spark(census.scan_monthly_csv(spark, table_dir)), key=repr)
    assert_same(got, _sorted(want))


@pytest.mark.parametrize("tables", TABLES)
def test_audit_value_types(spark, request, brute, tables):
    table_dir = request.getfixturevalue(tables)
    files, _, _ = brute(table_dir)
    kinds = Counter()
    for lines in files.values():
        for n, r in lines.items():
            f = bf.split_line(r["line"])
            if n < 2 or len(f) < 3:
                continue
            for cell in f[2:]:
                t = bf.strip(cell).replace(",", "")
                if t == "":
                    kinds["blank"] += 1
                elif t == "-":
                    kinds["dash"] += 1
                elif INTEGER.match(t):
                    kinds["integer"] += 1
                elif bf.number(t) is not None:
                    kinds["decimal"] += 1
                else:
                    kinds["text"] += 1
    got = dict(census.audit_value_types(spark, table_dir).collect())
    assert got == dict(kinds)


@pytest.mark.parametrize("tables", TABLES)
def test_audit_domains(spark, request, brute, tables):
    table_dir = request.getfixturevalue(tables)
    _, _, rows = brute(table_dir)
    want = Counter()
    for r in rows:
        want[("region", r["region"])] += 1
        want[("gender", r["gender"])] += 1
    got = {(c, v): n for c, v, n in census.audit_domains(spark, table_dir).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("tables", TABLES)
def test_resolved_and_duplicates(spark, request, brute, tables):
    table_dir = request.getfixturevalue(tables)
    _, _, rows = brute(table_dir)
    best = bf.resolved(rows)
    got = census.resolved_facts(spark, table_dir).select(
        "date", "region", "gender", "file_name", "line_no", "counts").collect()
    assert len(got) == len(best)
    for r in got:
        b = best[(r.date, r.region, r.gender)]
        assert (r.file_name, r.line_no, tuple(r.counts)) == (b["file_name"], b["line_no"], b["counts"])

    per_key = defaultdict(list)
    for r in rows:
        if not r["bad_key"]:
            per_key[(r["date"], r["region"], r["gender"])].append(r)
    want = []
    for k, rs in per_key.items():
        fs = {(r["source_id"], r["file_name"]) for r in rs}
        if len(fs) >= 2:
            want.append((*k, len(fs), len({r["counts"] for r in rs}),
                         min(r["landed_at"] for r in rs), max(r["landed_at"] for r in rs)))
    got = sorted(rows_of_spark(census.duplicate_deliveries(spark, table_dir)), key=repr)
    assert_same(got, _sorted(want))


@pytest.mark.parametrize("tables", TABLES)
def test_repair_report(spark, request, brute, tables):
    table_dir = request.getfixturevalue(tables)
    _, fl, _ = brute(table_dir)
    want = {}
    for pass_name, flag in (("subtotal", "subtotal"), ("shift", "shifted")):
        files = sorted({f["file_name"] for f in fl.values() if f[flag]})
        want[pass_name] = (len([f for f in fl.values() if f[flag]]), files)
    got = {r["pass"]: (r.n_files, list(r.files)) for r in census.repair_report(spark, table_dir).collect()}
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_late_files_and_freshness(spark, request, brute, tables):
    import datetime as dt

    table_dir = request.getfixturevalue(tables)
    _, fl, _ = brute(table_dir)
    want_late = []
    for f in fl.values():
        if f["month"] is None:
            continue
        midnight = dt.datetime(f["month"].year, f["month"].month, f["month"].day, tzinfo=dt.timezone.utc)
        days = (f["landed_at"] - midnight) // dt.timedelta(days=1)
        if days > 45:
            want_late.append((f["source_id"], f["file_name"], f["month"], f["landed_at"], days))
    got = sorted(rows_of_spark(census.late_files(spark, table_dir)), key=repr)
    assert_same(got, _sorted(want_late))

    per_source = defaultdict(list)
    for f in fl.values():
        per_source[f["source_id"]].append(f)
    want_fresh = []
    for sid, fs in per_source.items():
        months = sorted({f["month"] for f in fs if f["month"] is not None})
        if months:
            span = (months[-1].year * 12 + months[-1].month) - (months[0].year * 12 + months[0].month) + 1
            missing = span - len(months)
        else:
            missing = 0
        want_fresh.append((sid, len({f["file_name"] for f in fs}), len(months),
                           months[-1] if months else None, max(f["landed_at"] for f in fs), missing))
    got = sorted(rows_of_spark(census.source_freshness(spark, table_dir)), key=repr)
    assert_same(got, _sorted(want_fresh))


@pytest.mark.parametrize("tables", TABLES)
def test_revision_conflicts(spark, request, brute, tables):
    import pyarrow.parquet as pq

    table_dir = request.getfixturevalue(tables)
    _, _, rows = brute(table_dir)
    stored = {}
    for r in pq.read_table(f"{table_dir}/published_population.parquet").to_pylist():
        stored[(r["date"], r["region"], r["gender"])] = [r[f"age_{a}"] for a in range(101)]
    want = []
    for r in rows:
        if r["bad_key"]:
            continue
        s = stored.get((r["date"], r["region"], r["gender"]))
        if s is None:
            continue
        diffs = [abs(c - v) for c, v in zip(r["counts"], s) if v is not None and c != v]
        if diffs:
            want.append((r["source_id"], r["file_name"], r["line_no"], r["date"], r["region"],
                         r["gender"], len(diffs), sum(diffs)))
    got = sorted(rows_of_spark(census.revision_conflicts(spark, table_dir)), key=repr)
    assert_same(got, _sorted(want))


@pytest.mark.parametrize("tables", TABLES)
def test_detect_spikes(spark, request, brute, tables):
    table_dir = request.getfixturevalue(tables)
    _, _, rows = brute(table_dir)
    series = defaultdict(list)
    for (date, region, gender), r in bf.resolved(rows).items():
        series[(region, gender)].append((date, r["counts"]))
    want = []
    k, min_jump = 5, 50
    for (region, gender), points in series.items():
        points.sort()
        for i in range(1, len(points) - 1):
            for age in range(101):
                p, v, n = points[i - 1][1][age], points[i][1][age], points[i + 1][1][age]
                if p > 0 and n > 0 and (v > k * max(p, n) or k * v < min(p, n)) \
                        and abs(v - (p + n) / 2) >= min_jump:
                    want.append((points[i][0], region, gender, age, v, p, n, (p + n) / 2))
    got = sorted(rows_of_spark(census.detect_spikes(spark, table_dir)), key=repr)
    assert_same(got, _sorted(want))


@pytest.mark.parametrize("tables", TABLES)
def test_spike_repair_replaces_exactly_the_spikes(spark, request, brute, tables):
    table_dir = request.getfixturevalue(tables)
    spikes = {(r.date, r.region, r.gender, r.age): r.replacement
              for r in census.detect_spikes(spark, table_dir).collect()}
    resolved = {(r.date, r.region, r.gender): list(r.counts)
                for r in census.resolved_facts(spark, table_dir).collect()}
    repaired = census.ingest_spike_repaired(spark, table_dir).collect()
    assert len(repaired) == len(resolved)
    for r in repaired:
        before = resolved[(r.date, r.region, r.gender)]
        n = 0
        for a in range(101):
            key = (r.date, r.region, r.gender, a)
            if key in spikes:
                assert r[f"age_{a}"] == int(spikes[key] + 0.5)
                n += 1
            else:
                assert r[f"age_{a}"] == before[a]
        assert r.n_repaired == sum(1 for a in range(101)
                                   if (r.date, r.region, r.gender, a) in spikes
                                   and int(spikes[(r.date, r.region, r.gender, a)] + 0.5) != before[a])


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_lines_are_split_once_for_the_audit(spark, sf001):
    assert _plan(census.audit_value_types(spark, sf001)).count("regexp_extract_all") == 1


def test_lines_are_not_split_before_they_are_dealt_out(spark, sf001):
    before_shuffle = _plan(census.detect_spikes(spark, sf001)).split("RepartitionByExpression")[1:]
    assert before_shuffle and not any("regexp_extract_all" in part.split("Relation")[0] for part in before_shuffle)
