"""Accounts: registrations, logins and deletions replayed over the stored
users, and the access-log audit that depends on the deletions.

Account state is a per-email sequence.  Emails compare ignoring letter case,
so the key is the lower-cased email.  A valid registration succeeds exactly
when the email has no account, and a deletion exactly when it has one; either
way the account exists after a valid registration and not after a deletion.
So the state before any request is given by the latest earlier valid
registration or deletion of the same key (or the stored users when there is
none), which an ordered scan finds without a loop.  The scans run in two
levels (see ``emporium.operators.sequence``) so that one very busy email does
not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.expressions import customer_key, is_valid_email, utc_date, utc_floor
from emporium.operators.sequence import Carry, carry_many, carry_non_null
from emporium.sources.tables import read_tables

REGISTER_KINDS = {"register_customer": "customer", "register_courier": "courier"}
TOKEN_LIFETIME = "INTERVAL 1 HOUR"


def _missing(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def registration_check():
    """The stateless part of a registration's verdict (NULL when it passes)."""
    return (
        F.when(_missing("forename"), "Field forename is missing.")
        .when(_missing("surname"), "Field surname is missing.")
        .when(_missing("email"), "Field email is missing.")
        .when(F.col("password_len").isNull() | (F.col("password_len") == 0), "Field password is missing.")
        .when(~is_valid_email("email"), "Invalid email.")
        .when((F.col("password_len") < 8) | (F.col("password_len") > 256), "Invalid password.")
    )


def login_check():
    return (
        F.when(_missing("email"), "Field email is missing.")
        .when(
            F.col("password_len").isNull() | (F.col("password_len") == 0) | F.col("credential_digest").isNull(),
            "Field password is missing.",
        )
        .when(~is_valid_email("email"), "Invalid email.")
    )


def account_timeline(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Every auth request with the account state it meets.

    Columns added: ``check`` (stateless failure), ``exists_before`` (an account
    with that email exists just before the request), ``current`` (that
    account's digest, names and role), ``accepted`` for registrations and
    deletions, and ``next_registration`` (ts of the next accepted registration
    of the email).
    """
    kind = F.col("kind")
    is_reg = kind.isin(*REGISTER_KINDS)
    r = requests.select(
        "*",
        F.lower("email").alias("key"),
        F.when(is_reg, registration_check()).when(kind == "login", login_check()).alias("check"),
        utc_date("ts").alias("day"),
    )
    r = r.withColumn(
        "step",
        F.when(is_reg & F.col("check").isNull(), "R").when((kind == "delete") & F.col("email").isNotNull(), "D"),
    )
    stored = users.select(
        F.lower("email").alias("key"),
        F.struct("credential_digest", "forename", "surname", "role_name").alias("stored"),
    ).groupBy("key").agg(F.min("stored").alias("stored"))
    keyed = r.where(F.col("key").isNotNull()).join(stored.hint("merge"), "key", "left")
    order = ["ts", "request_id"]
    keyed = carry_non_null(keyed, ["key"], order, "day", F.col("step"), "prev_step")
    initial = F.when(F.col("stored").isNotNull(), "R").otherwise("D")
    keyed = keyed.withColumn("exists_before", F.coalesce("prev_step", initial) == "R")
    acc = (
        ((F.col("step") == "R") & ~F.col("exists_before"))
        | ((F.col("step") == "D") & F.col("exists_before"))
    )
    keyed = keyed.withColumn("accepted", acc)
    role = F.when(kind == "register_customer", "customer").otherwise("courier")
    new_account = F.when(
        (F.col("step") == "R") & F.col("accepted"),
        F.struct("credential_digest", "forename", "surname", role.alias("role_name")),
    )
    keyed = carry_many(keyed, ["key"], order, "day", [
        Carry(new_account, "last_registered"),
        Carry(F.when((F.col("step") == "R") & F.col("accepted"), F.col("ts")), "next_registration", forward=False),
    ])
    keyed = keyed.withColumn(
        "current", F.when(F.col("exists_before"), F.coalesce("last_registered", "stored"))
    ).drop("last_registered", "prev_step", "stored")
    unkeyed = r.where(F.col("key").isNull()).select(
        *r.columns, F.lit(False).alias("exists_before"), F.lit(False).alias("accepted"),
        F.lit(None).cast("timestamp").alias("next_registration"),
        F.lit(None).cast("struct<credential_digest:string,forename:string,surname:string,role_name:string>")
        .alias("current"),
    )
    return keyed.unionByName(unkeyed)


def registrations_frame(timeline: DataFrame) -> DataFrame:
    t = timeline.where(F.col("kind").isin(*REGISTER_KINDS))
    message = F.coalesce("check", F.when(~F.col("accepted"), "Email already exists."))
    role = F.when(F.col("kind") == "register_customer", "customer").otherwise("courier")
    return t.select("request_id", "email", role.alias("role_name"), message.isNull().alias("accepted"),
                    message.alias("message"))


def deletions_frame(timeline: DataFrame) -> DataFrame:
    t = timeline.where(F.col("kind") == "delete")
    ok = F.col("accepted")
    expires = F.least(F.col("ts") + F.expr(TOKEN_LIFETIME), F.col("next_registration"))
    return t.select(
        "request_id", "email", ok.alias("accepted"), F.when(~ok, "Unknown user.").alias("message"),
        F.when(ok, F.col("ts")).alias("revoked_at"), F.when(ok, expires).alias("expires_at"),
    )


def logins_frame(timeline: DataFrame) -> DataFrame:
    t = timeline.where(F.col("kind") == "login")
    matches = F.col("exists_before") & (F.col("current.credential_digest") == F.col("credential_digest"))
    message = F.coalesce("check", F.when(~F.coalesce(matches, F.lit(False)), "Invalid credentials."))
    ok = message.isNull()
    return t.select(
        "request_id", ok.alias("accepted"), message.alias("message"),
        F.when(ok, F.col("current.role_name")).alias("role_name"),
        F.when(ok, F.col("current.forename")).alias("forename"),
        F.when(ok, F.col("current.surname")).alias("surname"),
        F.when(ok, F.col("ts") + F.expr(TOKEN_LIFETIME)).alias("expires_at"),
        "ts", "email",
    )


def revocations(timeline: DataFrame) -> DataFrame:
    """email key, revoked_at, expires_at for each accepted deletion."""
    d = deletions_frame(timeline).where(F.col("accepted"))
    return d.select(F.lower("email").alias("key"), "revoked_at", "expires_at")


def new_users(users: DataFrame, timeline: DataFrame) -> DataFrame:
    """Users snapshot after the batch: accepted registrations added and
    accepted deletions removed, keeping each email's latest state."""
    t = timeline.where(F.col("accepted") & F.col("key").isNotNull())
    last = t.groupBy("key").agg(
        F.max_by(
            F.struct(
                F.col("step"), "email", "credential_digest", "forename", "surname",
                F.when(F.col("kind") == "register_customer", "customer").otherwise("courier").alias("role_name"),
            ),
            F.struct("ts", "request_id"),
        ).alias("last")
    )
    untouched = users.join(last, F.lower(users["email"]) == last["key"], "left_anti")
    added = last.where(F.col("last.step") == "R").select(
        "last.email", "last.credential_digest", "last.forename", "last.surname", "last.role_name"
    )
    return untouched.unionByName(added)


def access_outcomes(access_log: DataFrame, revoked: DataFrame) -> DataFrame:
    """request_id, ts, route, email, http_status, message per logged request."""
    return judge_access(access_log.dropDuplicates(["request_id"]), revoked)


def judge_access(access_log: DataFrame, revoked: DataFrame) -> DataFrame:
    """Role check and revocation check of logged requests (one row per row)."""
    # requests without a token get a key no email can have, so they spread
    # over all partitions instead of meeting in the NULL key's
    a = access_log.withColumn(
        "key", F.coalesce(F.lower("email"), F.concat(F.lit("\u0000"), F.col("request_id").cast("string")))
    )
    r = revoked.select(F.col("key").alias("rkey"), "revoked_at", "expires_at")
    j = a.join(
        r,
        (a["key"] == r["rkey"]) & (r["revoked_at"] <= a["ts"]) & (a["ts"] < r["expires_at"]),
        "left",
    )
    no_token = F.col("email").isNull() | F.col("token_role").isNull()
    expired = F.coalesce(F.col("token_expires_at") <= F.col("ts"), F.lit(False))
    wrong_role = F.instr(F.col("token_role"), F.col("required_role")) == 0
    status = (
        F.when(no_token | expired | wrong_role, 401).when(F.col("rkey").isNotNull(), 403).otherwise(200)
    )
    message = (
        F.when(no_token, "Missing Authorization Header")
        .when(expired, "Token has expired")
        .when(wrong_role, "Missing Authorization Header")
        .when(F.col("rkey").isNotNull(), "Permission denied!")
    )
    return j.select("request_id", "ts", "route", "email", status.cast("int").alias("http_status"),
                    message.alias("message"))


# --------------------------------------------------------------- jobs -------

def _timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    users, requests = read_tables(spark, tables_dir, "users", "auth_requests")
    return account_timeline(users, requests)


def user_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registrations_frame(_timeline(spark, tables_dir))


def login_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logins_frame(_timeline(spark, tables_dir)).drop("ts", "email")


def user_deletion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deletions_frame(_timeline(spark, tables_dir))


def write_account_snapshots(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the new users snapshot and the revocation windows under ``out_dir``."""
    users, requests = read_tables(spark, tables_dir, "users", "auth_requests")
    t = account_timeline(users, requests).persist()
    new_users(users, t).write.parquet(f"{out_dir}/users")
    deletions_frame(t).where(F.col("accepted")).select("email", "revoked_at", "expires_at").write.parquet(
        f"{out_dir}/revocations"
    )
    t.unpersist()


def revocation_windows(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Revocation windows from the requests that change accounts; logins
    change no state, so they are left out of the replay."""
    changes = requests.where(F.col("kind").isin("delete", *REGISTER_KINDS))
    return revocations(account_timeline(users, changes))


def _access(spark: SparkSession, tables_dir: str) -> DataFrame:
    users, requests, log = read_tables(spark, tables_dir, "users", "auth_requests", "access_log")
    return access_outcomes(log, revocation_windows(users, requests))


def access_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _access(spark, tables_dir).drop("ts")


def role_usage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _access(spark, tables_dir)
    return a.groupBy(utc_date("ts").alias("day"), "route").agg(
        F.count("*").alias("requests"),
        F.countDistinct(F.lower("email")).alias("users"),
        F.count_if(F.col("http_status") == 200).alias("ok"),
        F.count_if(F.col("http_status") == 401).alias("unauthorized"),
        F.count_if(F.col("http_status") == 403).alias("denied"),
    )


def login_failure_bursts(spark: SparkSession, tables_dir: str, min_failures: int = 5) -> DataFrame:
    """Accounts with at least ``min_failures`` wrong-credential logins in a
    10-minute window aligned to the hour."""
    return failure_bursts(logins_frame(_timeline(spark, tables_dir)), min_failures)


def failure_bursts(logins: DataFrame, min_failures: int = 5) -> DataFrame:
    """email, window_start, failures, first_ts, last_ts over judged logins."""
    failed = logins.where(F.col("message") == "Invalid credentials.")
    return (
        failed.groupBy(customer_key("email").alias("email"), utc_floor("ts", 600).alias("window_start"))
        .agg(F.count("*").alias("failures"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .where(F.col("failures") >= min_failures)
    )


def email_validity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    (users,) = read_tables(spark, tables_dir, "users")
    return users.select(
        "email", "role_name", is_valid_email("email").alias("valid"),
        F.coalesce(F.col("email").endswith("\n"), F.lit(False)).alias("trailing_newline"),
    )


def order_email_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders matched to accounts exactly, after case and space folding, or not."""
    orders, users = read_tables(spark, tables_dir, "shop_orders", "users")
    exact = users.select(F.col("email").alias("exact_email")).distinct()
    folded = users.groupBy(customer_key("email").alias("fkey")).agg(F.min("email").alias("folded_email"))
    o = orders.select(F.col("id").alias("order_id"), "email")
    j = o.join(exact, o["email"] == exact["exact_email"], "left").join(
        folded, customer_key(o["email"]) == folded["fkey"], "left"
    )
    match = (
        F.when(F.col("exact_email").isNotNull(), "exact").when(F.col("folded_email").isNotNull(), "folded")
        .otherwise("none")
    )
    return j.select(
        "order_id", "email", match.alias("match"), F.coalesce("exact_email", "folded_email").alias("user_email")
    )


EMAIL_VALIDITY_AUDIT_SQL = r"""
SELECT email, role_name,
       COALESCE(length(email) <= 256
                AND regexp_matches(email, '^[\pL\p{Nd}_]+@[A-Za-z_]+\.[A-Za-z]{2,3}\n?$'), false) AS valid,
       COALESCE(suffix(email, chr(10)), false) AS trailing_newline
FROM users
"""

ORDER_EMAIL_MATCHING_SQL = r"""
WITH f AS (
  SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS k, MIN(email) AS e FROM users GROUP BY 1
)
SELECT o.id AS order_id, o.email,
       CASE WHEN x.email IS NOT NULL THEN 'exact' WHEN f.e IS NOT NULL THEN 'folded' ELSE 'none' END AS match,
       COALESCE(x.email, f.e) AS user_email
FROM shop_orders o
LEFT JOIN (SELECT DISTINCT email FROM users) x ON x.email = o.email
LEFT JOIN f ON f.k = lower(regexp_replace(o.email, '^\s+|\s+$', '', 'g'))
"""


# the account replay as SQL: per lower-cased email, the state before a request
# is the step of the latest earlier valid registration (R) or deletion (D)
ACCOUNT_TIMELINE_SQL = r"""
WITH r AS (
  SELECT a.*, lower(email) AS key,
         CASE WHEN kind IN ('register_customer', 'register_courier') THEN
           CASE WHEN forename IS NULL OR forename = '' THEN 'Field forename is missing.'
                WHEN surname IS NULL OR surname = '' THEN 'Field surname is missing.'
                WHEN email IS NULL OR email = '' THEN 'Field email is missing.'
                WHEN password_len IS NULL OR password_len = 0 THEN 'Field password is missing.'
                WHEN NOT COALESCE(length(email) <= 256
                                  AND regexp_matches(email, '^[\pL\p{Nd}_]+@[A-Za-z_]+\.[A-Za-z]{2,3}\n?$'), false)
                  THEN 'Invalid email.'
                WHEN password_len < 8 OR password_len > 256 THEN 'Invalid password.' END
         WHEN kind = 'login' THEN
           CASE WHEN email IS NULL OR email = '' THEN 'Field email is missing.'
                WHEN password_len IS NULL OR password_len = 0 OR credential_digest IS NULL
                  THEN 'Field password is missing.'
                WHEN NOT COALESCE(length(email) <= 256
                                  AND regexp_matches(email, '^[\pL\p{Nd}_]+@[A-Za-z_]+\.[A-Za-z]{2,3}\n?$'), false)
                  THEN 'Invalid email.' END END AS chk
  FROM auth_requests a
), s AS (
  SELECT r.*, CASE WHEN kind IN ('register_customer', 'register_courier') AND chk IS NULL THEN 'R'
                   WHEN kind = 'delete' AND email IS NOT NULL THEN 'D' END AS step
  FROM r
), st AS (
  SELECT lower(email) AS key, MIN(struct_pack(credential_digest := credential_digest, forename := forename,
                                             surname := surname, role_name := role_name)) AS stored
  FROM users GROUP BY 1
), p AS (
  SELECT s.*, st.stored,
         COALESCE(last_value(step IGNORE NULLS) OVER (PARTITION BY s.key ORDER BY ts, request_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                  CASE WHEN st.stored IS NOT NULL THEN 'R' ELSE 'D' END) = 'R' AS exists_before
  FROM s LEFT JOIN st ON st.key = s.key
), a AS (
  SELECT p.*, COALESCE((step = 'R' AND NOT exists_before) OR (step = 'D' AND exists_before), false) AS accepted
  FROM p
), t AS (
  SELECT a.*,
         last_value(CASE WHEN step = 'R' AND accepted THEN struct_pack(
             credential_digest := credential_digest, forename := forename, surname := surname,
             role_name := CASE WHEN kind = 'register_customer' THEN 'customer' ELSE 'courier' END) END IGNORE NULLS)
           OVER (PARTITION BY key ORDER BY ts, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS last_registered,
         first_value(CASE WHEN step = 'R' AND accepted THEN ts END IGNORE NULLS)
           OVER (PARTITION BY key ORDER BY ts, request_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
           AS next_registration
  FROM a
)
SELECT t.*, CASE WHEN exists_before THEN COALESCE(last_registered, stored) END AS cur FROM t
"""

USER_REGISTRATION_SQL = f"""
WITH t AS ({ACCOUNT_TIMELINE_SQL}),
m AS (SELECT t.*, COALESCE(chk, CASE WHEN NOT accepted THEN 'Email already exists.' END) AS message
      FROM t WHERE kind IN ('register_customer', 'register_courier'))
SELECT request_id, email, CASE WHEN kind = 'register_customer' THEN 'customer' ELSE 'courier' END AS role_name,
       message IS NULL AS accepted, message FROM m
"""

USER_DELETION_SQL = f"""
WITH t AS ({ACCOUNT_TIMELINE_SQL})
SELECT request_id, email, accepted, CASE WHEN NOT accepted THEN 'Unknown user.' END AS message,
       CASE WHEN accepted THEN ts END AS revoked_at,
       CASE WHEN accepted THEN least(ts + INTERVAL 1 HOUR, COALESCE(next_registration, ts + INTERVAL 1 HOUR)) END
         AS expires_at
FROM t WHERE kind = 'delete'
"""

LOGIN_AUDIT_SQL = f"""
WITH t AS ({ACCOUNT_TIMELINE_SQL}),
m AS (SELECT t.*, COALESCE(chk, CASE WHEN NOT COALESCE(exists_before AND cur.credential_digest = credential_digest,
                                                        false) THEN 'Invalid credentials.' END) AS message
      FROM t WHERE kind = 'login')
SELECT request_id, message IS NULL AS accepted, message,
       CASE WHEN message IS NULL THEN cur.role_name END AS role_name,
       CASE WHEN message IS NULL THEN cur.forename END AS forename,
       CASE WHEN message IS NULL THEN cur.surname END AS surname,
       CASE WHEN message IS NULL THEN ts + INTERVAL 1 HOUR END AS expires_at
FROM m
"""

ACCESS_OUTCOMES_SQL = f"""
WITH t AS ({ACCOUNT_TIMELINE_SQL}),
rv AS (
  SELECT key, ts AS revoked_at,
         least(ts + INTERVAL 1 HOUR, COALESCE(next_registration, ts + INTERVAL 1 HOUR)) AS expires_at
  FROM t WHERE kind = 'delete' AND accepted
), a AS (SELECT DISTINCT ON (request_id) * FROM access_log),
j AS (
  SELECT a.*, EXISTS (SELECT 1 FROM rv WHERE rv.key = lower(a.email) AND rv.revoked_at <= a.ts
                      AND a.ts < rv.expires_at) AS revoked
  FROM a
)
SELECT request_id, ts, route, email,
       CAST(CASE WHEN email IS NULL OR token_role IS NULL THEN 401
                 WHEN token_expires_at <= ts THEN 401
                 WHEN strpos(token_role, required_role) = 0 THEN 401
                 WHEN revoked THEN 403 ELSE 200 END AS INTEGER) AS http_status,
       CASE WHEN email IS NULL OR token_role IS NULL THEN 'Missing Authorization Header'
            WHEN token_expires_at <= ts THEN 'Token has expired'
            WHEN strpos(token_role, required_role) = 0 THEN 'Missing Authorization Header'
            WHEN revoked THEN 'Permission denied!' END AS message
FROM j
"""

ACCESS_AUDIT_SQL = f"""
WITH x AS ({ACCESS_OUTCOMES_SQL})
SELECT request_id, route, email, http_status, message FROM x
"""

ROLE_USAGE_DAILY_SQL = f"""
WITH x AS ({ACCESS_OUTCOMES_SQL})
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, route, COUNT(*) AS requests,
       COUNT(DISTINCT lower(email)) AS users,
       COUNT(*) FILTER (WHERE http_status = 200) AS ok,
       COUNT(*) FILTER (WHERE http_status = 401) AS unauthorized,
       COUNT(*) FILTER (WHERE http_status = 403) AS denied
FROM x GROUP BY 1, 2
"""

LOGIN_FAILURE_BURSTS_SQL = f"""
WITH l AS ({LOGIN_AUDIT_SQL}),
f AS (
  SELECT lower(regexp_replace(a.email, '^\\s+|\\s+$', '', 'g')) AS email,
         to_timestamp(floor(epoch_us(a.ts) / 600000000) * 600) AS window_start, a.ts
  FROM l JOIN auth_requests a USING (request_id) WHERE l.message = 'Invalid credentials.'
)
SELECT email, window_start, COUNT(*) AS failures, MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM f GROUP BY 1, 2 HAVING COUNT(*) >= 5
"""
