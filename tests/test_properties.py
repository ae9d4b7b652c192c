"""Property tests: column steps agree with plain-Python statements of the same rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from archivepulse.functions.columns import (
    address_domain,
    epoch_ms,
    is_valid_address,
    pocket_of,
    release_of,
    week_start_ms,
)

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
WEEK_US = 7 * 86_400 * 1_000_000
SHIFT_US = 3 * 86_400 * 1_000_000


def py_week_ms(us):
    return None if us is None else ((us + SHIFT_US) // WEEK_US * WEEK_US - SHIFT_US) // 1000


def py_epoch_ms(us):
    return None if us is None else us // 1_000_000 * 1000


def py_release(d):
    return None if d is None else d.split("-", 1)[0]


def py_pocket(d):
    return None if d is None else (d.split("-", 1)[1] if "-" in d else "")


_VALID = re.compile(r"[A-Za-z0-9_.+=-]+@([A-Za-z0-9-]+\.)*[A-Za-z]{2,}\n?")


def py_valid(e):
    return None if e is None else _VALID.fullmatch(e) is not None


def py_domain(e):
    if e is None or "@" not in e:
        return None
    tail = e.rsplit("@", 1)[1]
    if tail.endswith(("\n", "\r")):
        tail = tail[:-1]
    return tail.lower()


micros = st.one_of(st.none(), st.integers(min_value=-(10**15), max_value=4 * 10**15))
text_alphabet = st.sampled_from(list("ab-Z9._+=@ \n\ré%"))
texts = st.one_of(st.none(), st.text(alphabet=text_alphabet, max_size=12))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(micros, texts, texts), min_size=1, max_size=30))
def test_column_steps_match_python(spark, rows):
    data = [
        (None if us is None else EPOCH + dt.timedelta(microseconds=us), d, e) for us, d, e in rows
    ]
    df = spark.createDataFrame(data, "ts timestamp, d string, e string")
    got = df.select(
        week_start_ms("ts"), epoch_ms("ts"), release_of("d"), pocket_of("d"), is_valid_address("e"), address_domain("e")
    ).collect()
    want = [
        (py_week_ms(us), py_epoch_ms(us), py_release(d), py_pocket(d), py_valid(e), py_domain(e)) for us, d, e in rows
    ]
    assert [tuple(r) for r in got] == want
