"""Accounts and access: against a sequential model and on the documented cases."""

import datetime as dt

import pytest

import models
from emporium.plans import accounts
from emporium.sources.tables import read_tables, schema

T0 = dt.datetime(2025, 5, 1, 9, 0, tzinfo=dt.timezone.utc)
DIGEST = "d" * 64  # made-up credential digest for the tests


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_timeline_matches_sequential_model(spark, data_root, folder):
    users, reqs = read_tables(spark, f"{data_root}/{folder}", "users", "auth_requests")
    want = models.accounts([r.asDict() for r in users.collect()], [r.asDict() for r in reqs.collect()])
    t = accounts.account_timeline(users, reqs)
    got = {}
    for r in accounts.registrations_frame(t).collect():
        got[r.request_id] = {"message": r.message}
    for r in accounts.deletions_frame(t).collect():
        got[r.request_id] = {"message": r.message}
        if r.accepted:
            got[r.request_id].update(revoked_at=r.revoked_at, expires_at=r.expires_at)
    for r in accounts.logins_frame(t).collect():
        got[r.request_id] = {"message": r.message}
        if r.accepted:
            got[r.request_id].update(role_name=r.role_name, forename=r.forename, surname=r.surname,
                                     expires_at=r.expires_at)
    want = {k: {a: b for a, b in v.items() if a != "kind"} for k, v in want.items()}
    assert got == want


def _req(i, kind, email, minutes, forename="Ann", surname="Lee", password_len=12, digest=DIGEST):
    return (i, T0 + dt.timedelta(minutes=minutes), kind, email, forename, surname, password_len, digest)


def test_registration_messages(spark):
    users = spark.createDataFrame([("owner@shop.cc", DIGEST, "O", "W", "owner")], schema("users"))
    reqs = spark.createDataFrame([
        _req(1, "register_customer", "a@b.cc", 0, forename=""),
        _req(2, "register_customer", "a@b.cc", 1, surname=None),
        _req(3, "register_customer", "", 2),
        _req(4, "register_customer", "a@b.cc", 3, password_len=None),
        _req(5, "register_customer", " ", 4),
        _req(6, "register_customer", "a.b@a.com", 5),
        _req(7, "register_customer", "a@a1.com", 6),
        _req(8, "register_customer", "a@a.info", 7),
        _req(9, "register_customer", "a@b.cc", 8, password_len=4),
        _req(10, "register_customer", "OWNER@shop.cc", 9),
        _req(11, "register_courier", "é@a.com", 10),
        _req(12, "register_customer", "x@y.zz\n", 11),
        _req(13, "register_customer", "Ab@Cd.EF", 12, forename=" "),
    ], schema("auth_requests"))
    got = {r.request_id: (r.message, r.role_name) for r in accounts.registrations_frame(
        accounts.account_timeline(users, reqs)).collect()}
    assert got == {
        1: ("Field forename is missing.", "customer"), 2: ("Field surname is missing.", "customer"),
        3: ("Field email is missing.", "customer"), 4: ("Field password is missing.", "customer"),
        5: ("Invalid email.", "customer"), 6: ("Invalid email.", "customer"), 7: ("Invalid email.", "customer"),
        8: ("Invalid email.", "customer"), 9: ("Invalid password.", "customer"),
        10: ("Email already exists.", "customer"), 11: (None, "courier"), 12: (None, "customer"),
        13: (None, "customer"),
    }


def test_deletion_window_and_access(spark):
    users = spark.createDataFrame([("c@d.cc", DIGEST, "C", "D", "customer")], schema("users"))
    reqs = spark.createDataFrame([
        _req(1, "delete", "c@d.cc", 0),
        _req(2, "delete", "C@D.cc", 5),
        _req(3, "login", "c@d.cc", 10),
        _req(4, "register_customer", "c@d.cc", 30),
        _req(5, "login", "c@d.cc", 31),
    ], schema("auth_requests"))
    t = accounts.account_timeline(users, reqs)
    dels = {r.request_id: (r.message, r.expires_at) for r in accounts.deletions_frame(t).collect()}
    assert dels[2] == ("Unknown user.", None)
    assert dels[1][0] is None and dels[1][1] == (T0 + dt.timedelta(minutes=30)).replace(tzinfo=None)
    logins = {r.request_id: r.message for r in accounts.logins_frame(t).collect()}
    assert logins == {3: "Invalid credentials.", 5: None}
    exp = T0 + dt.timedelta(hours=5)
    log = spark.createDataFrame([
        (1, T0 + dt.timedelta(minutes=10), "/order", "customer", "c@d.cc", "customer", exp),
        (2, T0 + dt.timedelta(minutes=40), "/order", "customer", "c@d.cc", "customer", exp),
        (3, T0 + dt.timedelta(minutes=10), "/order", "customer", None, None, None),
        (4, T0 + dt.timedelta(minutes=10), "/order", "customer", "c@d.cc", "courier", exp),
        (5, T0 + dt.timedelta(minutes=10), "/order", "customer", "c@d.cc", "customer", T0),
        (5, T0 + dt.timedelta(minutes=10), "/order", "customer", "c@d.cc", "customer", T0),
    ], schema("access_log"))
    got = {r.request_id: (r.http_status, r.message) for r in
           accounts.access_outcomes(log, accounts.revocations(t)).collect()}
    assert got == {
        1: (403, "Permission denied!"), 2: (200, None), 3: (401, "Missing Authorization Header"),
        4: (401, "Missing Authorization Header"), 5: (401, "Token has expired"),
    }


def test_failure_bursts_in_aligned_windows(spark):
    users = spark.createDataFrame([("c@d.cc", DIGEST, "C", "D", "customer")], schema("users"))
    wrong = "e" * 64  # made-up wrong digest
    minutes = [1, 2, 3, 4, 9, 11, 12]  # five failures in [0, 10), two in [10, 20)
    reqs = spark.createDataFrame(
        [_req(i, "login", "C@d.cc" if i % 2 else "c@d.cc\n", m, digest=wrong) for i, m in enumerate(minutes)]
        + [_req(99, "login", "c@d.cc", 5)], schema("auth_requests"))
    got = [tuple(r) for r in accounts.failure_bursts(accounts.logins_frame(
        accounts.account_timeline(users, reqs))).collect()]
    naive = T0.replace(tzinfo=None)
    assert got == [("c@d.cc", naive, 5, naive + dt.timedelta(minutes=1), naive + dt.timedelta(minutes=9))]
