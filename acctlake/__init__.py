"""acctlake: user-account and credential data jobs on Spark.

Deterministic generation, idempotent bulk loads, constraint checks, state
rules between users and credentials, set-based bulk updates, login and
password reports, restricted views and point-in-time reads over a change log,
all as DataFrame functions.
"""
