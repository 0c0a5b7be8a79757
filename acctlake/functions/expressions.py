"""Scalar expressions the generator, the procedures and the reports share.

All of them are built-in Column expressions, so they run inside whole-stage
code generation. Time helpers never depend on the session time zone: instants
go through epoch seconds and wall clocks through their date and time of day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlake.functions.collation import ci_equals
from acctlake.schema import STATE_ACTIVE, STATE_INACTIVE

# The reference time the jobs use by default (a wall clock, UTC).
DEFAULT_AS_OF = dt.datetime(2025, 10, 22, 12, 0, 0)
SECONDS_PER_DAY = 86400


def as_of_literal(as_of: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of any time zone setting."""
    return F.lit(as_of.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def instant_seconds(value: dt.datetime) -> int:
    """Epoch seconds of a naive UTC wall clock."""
    return int(value.replace(tzinfo=dt.timezone.utc).timestamp())


def instant_literal(value: dt.datetime) -> Column:
    """A UTC instant literal (``timestamp``) from a naive UTC wall clock."""
    since = value.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(since // dt.timedelta(microseconds=1)))


def minus_days(ts: Column, days: Column | int) -> Column:
    """``DATE_SUB(t, INTERVAL n DAY)`` keeping the time of day."""
    days = days if isinstance(days, Column) else F.lit(days)
    return ts - F.make_dt_interval(days.cast("long"))


def wall_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall clock (``timestamp_ntz``)."""
    return (
        F.unix_date(F.to_date(ts)).cast("long") * SECONDS_PER_DAY
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def utc_day(instant: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int"))


def utc_second_of_day(instant: Column) -> Column:
    """Seconds since UTC midnight, 0 to 86399 (``SEC_TO_TIME`` inverse)."""
    return F.pmod(F.unix_seconds(instant), F.lit(SECONDS_PER_DAY)).cast("int")


def date_plus_seconds(day: Column, seconds: Column) -> Column:
    """``TIMESTAMP(date, SEC_TO_TIME(s))`` as a wall clock."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (wall clocks), rounded down to the microsecond."""
    days = F.date_diff(F.to_date(end), F.to_date(start))
    return (days - F.when(_time_of_day(end) < _time_of_day(start), 1).otherwise(0)).cast("int")


def _time_of_day(ts: Column) -> Column:
    """The time since midnight of a wall clock, as an interval."""
    return ts - F.to_date(ts).cast("timestamp_ntz")


def sha256_upper(text: Column) -> Column:
    """Upper-case hex SHA-256 of the UTF-8 text."""
    return F.upper(F.sha2(text, 256))


def password_digest(id_col: Column) -> Column:
    """The synthetic password hash of the generator: SHA-256 of ``'pw:' + id``."""
    return sha256_upper(F.concat(F.lit("pw:"), id_col.cast("string")))


def salt_digest(id_col: Column) -> Column:
    """The synthetic salt: the first 32 hex digits of SHA-256 of ``'salt:' + id``."""
    return F.substring(sha256_upper(F.concat(F.lit("salt:"), id_col.cast("string"))), 1, 32)


def state_by_rule(n: Column) -> Column:
    """``INACTIVO`` on multiples of 7, else ``ACTIVO``."""
    return F.when(n % 7 == 0, F.lit(STATE_INACTIVE)).otherwise(F.lit(STATE_ACTIVE))


def string_functions(users: DataFrame) -> DataFrame:
    """Concatenation, case mapping, slicing and digests, one row per user."""
    distinct = users.select("id_usuario", "nombre", "apellido", "username", "email").distinct()
    return distinct.select(
        "id_usuario",
        F.concat(F.col("nombre"), F.lit(" "), F.col("apellido")).alias("nombre_completo"),
        F.lower("username").alias("username_lower"),
        F.upper("username").alias("username_upper"),
        F.substring("email", 1, 5).alias("email_inicio"),
        password_digest(F.col("id_usuario")).alias("digest"),
    )


def date_functions(creds: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Day arithmetic, seconds of day and date plus time, one row per credential."""
    login = F.col("ultima_sesion")
    changed = F.col("ultimo_cambio")
    day = utc_day(login)
    secs = utc_second_of_day(login)
    return creds.select(
        "id_credencial",
        day.alias("login_dia"),
        secs.alias("login_segundos"),
        date_plus_seconds(day, secs).alias("login_rearmado"),
        minus_days(changed, 30).alias("cambio_menos_30"),
        whole_days_between(changed, as_of_literal(as_of)).alias("dias_desde_cambio"),
    )


def numeric_and_conditional(users: DataFrame) -> DataFrame:
    """Remainders, first-match conditions and three-valued tests, one row per user."""
    distinct = users.select("id_usuario", "apellido", "activo", "estado").distinct()
    n = F.col("id_usuario")
    return distinct.select(
        "id_usuario",
        (n % 5).alias("resto_5"),
        (n % 7).alias("resto_7"),
        ((n - 1) % 20 + 1).alias("indice_nombre"),
        state_by_rule(n).alias("estado_por_regla"),
        (n % 5 == 0).alias("inactivo_por_regla"),
        F.col("apellido").isNull().alias("sin_apellido"),
        (F.col("activo") & ci_equals("estado", STATE_ACTIVE)).alias("activo_y_activo"),
    )
