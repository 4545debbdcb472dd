"""Calendar jobs against plain loops over the same rows."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from frames import data_dir

from churnlens.operators.evaluation import ranks_from_highest
from churnlens.plans import history, renewals
from churnlens.sources.tables import read_sources
from test_renewals import _day

DAY = dt.timedelta(1)
FEATURES = [*history.PAYMENT_COLUMNS, *history.USAGE_COLUMNS]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, request):
    base = data_dir(request.param)
    names = ["members", "payment_transactions", "user_logs", "served_answers"]
    return base, {n: df.collect() for n, df in read_sources(spark, base, names).items()}


def _total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def _features(payments, logs):
    """The totals by their rules over one subscriber's rows."""
    count = lambda rows: len(rows) or None
    return (
        count(payments), _total(p.payment_plan_days for p in payments), _total(p.actual_amount_paid for p in payments),
        _total(u.num_100 for u in logs), _total(u.num_985 for u in logs), _total(u.total_secs for u in logs), _total(u.num_unq for u in logs), count(logs),
    )


def _shown(values):
    """Values with nine digits, since sums of doubles depend on their order."""
    return tuple(None if v is None else f"{v:.9g}" for v in values)


def _by_id(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.msno].append(r)
    return found


def test_membership_periods(spark, tables):
    base, rows = tables
    used = defaultdict(list)
    for p in rows["payment_transactions"]:
        paid = _day(p.transaction_date)
        if p.is_cancel != 1 and paid:
            used[p.msno].append((paid, max(paid, _day(p.membership_expire_date) or paid), p.actual_amount_paid))
    newest = max(paid for mine in used.values() for paid, _, _ in mine)
    number = lambda day: int(day.strftime("%Y%m%d"))
    want = {}
    for msno, mine in used.items():
        periods = []
        for paid in sorted({p for p, _, _ in mine}):
            covered = [end for p, end, _ in mine if p < paid]
            if not covered or paid > max(covered) + 30 * DAY:
                periods.append([])
            periods[-1] += [r for r in mine if r[0] == paid]
        for i, period in enumerate(periods, 1):
            end = max(e for _, e, _ in period)
            want[msno, i] = (number(min(p for p, _, _ in period)), number(end), len(period), _total(a for _, _, a in period), end < newest - 30 * DAY)
            assert i == len(periods) or want[msno, i][-1]
    assert {(r[0], r[1]): tuple(r[2:]) for r in history.membership_periods(spark, base).collect()} == want


def test_listening_before_expiry(spark, tables):
    base, rows = tables
    ended = {(r.msno, r.expires, r.is_churn) for r in renewals.monthly_training_set(spark, base).collect()}
    logs = _by_id(rows["user_logs"])
    want = {(churn, week): [0, 0, 0] for churn in {c for _, _, c in ended} for week in range(12)}
    for msno, expires, churn in ended:
        days, songs = defaultdict(set), Counter()
        for u in logs[msno]:
            if _day(u.date) and 0 <= (_day(expires) - _day(u.date)).days <= 83:
                week = (_day(expires) - _day(u.date)).days // 7
                days[week].add(u.date)
                songs[week] += u.num_100 or 0
        for week in days:
            for i, n in enumerate((1, len(days[week]), songs[week])):
                want[churn, week][i] += n
    members = Counter(c for _, _, c in ended)
    got = {(r[0], r[1]): tuple(r[2:]) for r in history.listening_before_expiry(spark, base).collect()}
    assert got == {k: (members[k[0]], *v) for k, v in want.items()}


def test_served_answer_features(spark, tables):
    base, rows = tables
    payments, logs, copies = _by_id(rows["payment_transactions"]), _by_id(rows["user_logs"]), Counter(m.msno for m in rows["members"])
    want = Counter()
    for a in {a.answer_id: a for a in rows["served_answers"]}.values():
        day = a.answered_at.date()  # the session's time zone is UTC
        known = lambda of, date: [r for r in of.get(a.msno, []) if a.msno is not None and _day(r[date]) and _day(r[date]) < day]
        values = _features(known(payments, "transaction_date"), known(logs, "date"))
        want[a.answer_id, _shown(values)] += max(copies[a.msno] if a.msno is not None else 0, 1)
    got = Counter()
    for r in history.served_answer_features(spark, base).collect():
        got[r.answer_id, _shown(r[c] for c in FEATURES)] += 1
    assert got == want


def test_ranks_count_higher_rows(spark):
    rows = spark.createDataFrame([(0.5,), (0.9,), (0.5,), (None,), (0.1,)], "p double")
    assert {r.p: r["rank"] for r in ranks_from_highest(rows, "p").collect()} == {0.9: 1, 0.5: 2, 0.1: 4}
