"""Renewal jobs against plain loops over the same rows."""

import datetime as dt
from collections import defaultdict

import pytest
from frames import data_dir

from churnlens.plans import renewals, serving
from churnlens.sources.tables import read_sources


def _day(number):
    try:
        return dt.datetime.strptime(str(number), "%Y%m%d").date() if number and len(str(number)) == 8 else None
    except ValueError:
        return None


def _month(day):
    return day.year * 12 + day.month - 1


def _yyyymm(month):
    return month // 12 * 100 + month % 12 + 1


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, request):
    base = data_dir(request.param)
    names = ["train", "members", "payment_transactions", "user_logs", "served_answers"]
    return base, {n: df.collect() for n, df in read_sources(spark, base, names).items()}


def test_cohort_retention(spark, tables):
    base, rows = tables
    months = defaultdict(list)
    for p in rows["payment_transactions"]:
        paid, expires = _day(p.transaction_date), _day(p.membership_expire_date)
        if p.is_cancel != 1 and paid:
            months[p.msno].append((_month(paid), _month(max(paid, expires or paid))))
    newest = max(first for spans in months.values() for first, _ in spans)
    want = defaultdict(lambda: [0, 0])
    for spans in months.values():
        cohort = min(spans)[0]
        for month in range(cohort, newest + 1):
            want[_yyyymm(cohort), month - cohort][0] += 1
            want[_yyyymm(cohort), month - cohort][1] += any(a <= month <= b for a, b in spans)
    got = renewals.cohort_retention(spark, base).collect()
    assert {(r.cohort, r.months_since): [r.subscribers, r.active] for r in got} == want
    assert len(got) == len(want) and all(r.retention == r.active / r.subscribers for r in got)


def test_recomputed_labels(spark, tables):
    base, rows = tables
    payments = defaultdict(list)
    for p in rows["payment_transactions"]:
        paid, expires = (None if d == 19700101 else _day(d) for d in (p.transaction_date, p.membership_expire_date))
        payments[p.msno].append((paid, expires, p.is_cancel))
    newest, grace = max(paid for mine in payments.values() for paid, _, _ in mine if paid), dt.timedelta(30)
    want = defaultdict(int)
    for label in rows["train"]:
        mine = payments.get(label.msno, [])
        end = max((e for _, e, _ in mine if e and e <= newest - grace), default=None)
        renewed = end and any(c != 1 and e and e > end and p and p <= end + grace for p, e, c in mine)
        want[label.is_churn, None if end is None else int(not renewed)] += 1
    got = renewals.label_recomputation_check(spark, base).collect()
    assert {(r.is_churn, r.recomputed): r["rows"] for r in got} == want


def test_monthly_training_set(spark, tables):
    base, rows = tables
    payments, logs, members = defaultdict(list), defaultdict(list), defaultdict(int)
    for p in rows["payment_transactions"]:
        if _day(p.transaction_date):
            payments[p.msno].append((_day(p.transaction_date), _day(p.membership_expire_date), p))
    for u in rows["user_logs"]:
        if _day(u.date):
            logs[u.msno].append((_day(u.date), u))
    for m in rows["members"]:
        members[m.msno] += 1
    newest, grace = max(p[0] for mine in payments.values() for p in mine), dt.timedelta(30)
    add = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    want = []
    for msno, mine in payments.items():
        for month in {_month(e) for _, e, _ in mine if e}:
            first = dt.date(month // 12, month % 12 + 1, 1)
            known = [p for p in mine if p[0] < first]
            end = max((e for _, e, _ in known if e), default=None)
            if end is None or _month(end) != month or end > newest - grace:
                continue
            churn = not any(first <= d <= end + grace and p.is_cancel != 1 and e and e > end for d, e, p in mine)
            heard = [u for d, u in logs.get(msno, []) if d < first]
            want += [(
                _yyyymm(month), msno, int(end.strftime("%Y%m%d")), int(churn), len(known), add([p[2].payment_plan_days for p in known]),
                add([p[2].actual_amount_paid for p in known]), add([u.num_100 for u in heard]), add([u.num_unq for u in heard]), len(heard) or None,
            )] * max(1, members[msno])
    got = renewals.monthly_training_set(spark, base).select(
        "month", "msno", "expires", "is_churn", "transaction_count", "total_plan_days", "total_amount_paid",
        "total_songs_completed", "total_unique_songs", "listening_day_count",
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert want


def test_served_accuracy(spark, tables):
    base, rows = tables
    labels = defaultdict(set)
    for t in rows["train"]:
        if t.msno is not None and t.is_churn is not None:
            labels[t.msno].add(t.is_churn)
    want = defaultdict(lambda: [0] * 6)
    for a in {a.answer_id: a for a in rows["served_answers"]}.values():
        known = labels.get(a.msno, set())
        counts = want[a.run_id]
        counts[0] += 1
        if len(known) != 1 or a.churn_prediction is None:
            counts[1] += 1
        else:
            counts[{(1, 1): 2, (1, 0): 3, (0, 1): 4, (0, 0): 5}[a.churn_prediction, min(known)]] += 1
    got = {r[0]: list(r[1:7]) for r in serving.served_prediction_accuracy(spark, base).collect()}
    assert got == want


def test_training_rows_gather_no_payments(spark):
    """Lists of payments per subscriber would make Spark sort all rows of the month totals."""
    s = read_sources(spark, data_dir("sf0.001"), ["members", "payment_transactions", "user_logs"])
    rows = renewals.monthly_training_rows(s["members"], s["payment_transactions"], s["user_logs"])
    assert "collect_" not in rows._jdf.queryExecution().optimizedPlan().toString()
