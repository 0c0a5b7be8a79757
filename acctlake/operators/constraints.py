"""Constraint checks as jobs: NOT NULL, length limits, keys, uniqueness, domain, foreign keys.

Each check returns violations as ``(table_name, constraint_name, row_key,
value)``. Row-level checks of one table run in a single scan: every condition
becomes an optional struct in an array that is exploded, so adding a check adds
no pass over the data. Key checks aggregate first (map-side partial counts, so a
hot value is combined before the shuffle) and join the few offending keys back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctlake.functions.collation import ci, ci_equals, fold
from acctlake.operators.joins import distinct_by_key
from acctlake.schema import CREDENCIAL, STATE_ACTIVE, STATE_INACTIVE, USUARIO, TableSpec

VIOLATION_COLUMNS = ["table_name", "constraint_name", "row_key", "value"]


class ConstraintViolation(RuntimeError):
    """Raised when a write is refused because its input breaks a constraint."""


def distinct_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per primary key value: repeated stored rows are exact copies."""
    return distinct_by_key(df, spec.primary_key)


def _explode_checks(df: DataFrame, spec: TableSpec, checks: list[tuple[str, Column, Column]]) -> DataFrame:
    """One row per broken check and key, found in the scan; only these rows are shuffled to drop repeats."""
    items = [
        F.when(cond, F.struct(F.lit(name).alias("constraint_name"), value.cast("string").alias("value")))
        for name, cond, value in checks
    ]
    if not items:
        return df.sparkSession.createDataFrame(
            [], "table_name string, constraint_name string, row_key bigint, value string"
        )
    found = df.select(
        F.col(spec.primary_key).cast("long").alias("row_key"),
        F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("_v"),
    ).distinct()
    return found.select(
        F.lit(spec.name).alias("table_name"), F.col("_v.constraint_name"), "row_key", F.col("_v.value")
    )


def not_null_checks(spec: TableSpec) -> list[tuple[str, Column, Column]]:
    return [(f"not_null_{c}", F.col(c).isNull(), F.lit(None).cast("string")) for c in spec.not_null]


def length_checks(spec: TableSpec) -> list[tuple[str, Column, Column]]:
    """Limits in Unicode code points; trailing spaces count, NULL never violates."""
    return [(f"length_{c}", F.char_length(c) > F.lit(n), F.col(c)) for c, n in spec.limits.items()]


def in_state_domain(col: str) -> Column:
    """NULL for NULL (an unknown result passes a CHECK), else whether the value is in the domain."""
    return ci_equals(col, STATE_ACTIVE) | ci_equals(col, STATE_INACTIVE)


def check_checks(spec: TableSpec) -> list[tuple[str, Column, Column]]:
    return [("check_estado", F.col(c).isNotNull() & ~in_state_domain(c), F.col(c)) for c in spec.state_columns]


def null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    return _explode_checks(df, spec, not_null_checks(spec))


def length_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    return _explode_checks(df, spec, length_checks(spec))


def check_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    return _explode_checks(df, spec, check_checks(spec))


def row_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """NOT NULL, length and domain checks of one table in one scan."""
    return _explode_checks(df, spec, not_null_checks(spec) + length_checks(spec) + check_checks(spec))


def primary_key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Key values held by more than one stored row, or NULL; exact copies count separately."""
    key = spec.primary_key
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where((F.col("rows") > 1) | F.col(key).isNull()).select(
        F.lit(spec.name).alias("table_name"), F.col(key).cast("long").alias("row_key"), "rows"
    )


def is_string_column(spec: TableSpec, col: str) -> bool:
    return spec.column(col).data_type == "string"


def shared_values(df: DataFrame, key: str, col: str, collated: bool) -> DataFrame:
    """Rows (``key``, ``col``) whose value is shared with a row of another key; NULLs never collide.

    ``df`` holds one row per key, so a value count above one means another key.
    For strings compared ignoring case and accents, rows are first counted per
    spelling, so a hot value held by a large share of the rows costs one row.
    Spellings are grouped on a plain folded key, and only groups of more than
    one row are compared under the collation.
    """
    keyed = df.select(key, col).where(F.col(col).isNotNull())
    if not collated:
        dup = keyed.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(col)
        return keyed.join(dup, col, "left_semi")
    spellings = keyed.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).withColumn("_f", fold(col))
    alike = spellings.withColumn("_t", F.sum("_n").over(Window.partitionBy("_f"))).where(F.col("_t") > 1)
    equal = alike.withColumn("_e", F.sum("_n").over(Window.partitionBy("_f", ci(col)))).where(F.col("_e") > 1)
    return keyed.join(equal.select(col), col, "left_semi")


def unique_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Every member of a group of rows sharing a unique value (collated for strings)."""
    parts = []
    for col in spec.unique:
        # Only the key and the value are shuffled; repeated rows are exact copies.
        rows = distinct_by_key(df.select(spec.primary_key, col), spec.primary_key)
        shared = shared_values(rows, spec.primary_key, col, is_string_column(spec, col))
        parts.append(
            shared.select(
                F.lit(spec.name).alias("table_name"),
                F.lit(f"unique_{col}").alias("constraint_name"),
                F.col(spec.primary_key).cast("long").alias("row_key"),
                F.col(col).cast("string").alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_violations(child: DataFrame, parent: DataFrame, spec: TableSpec = CREDENCIAL) -> DataFrame:
    """Non-NULL child keys naming no parent row."""
    out = None
    for child_col, _parent_table, parent_col in spec.foreign_keys:
        parents = parent.select(F.col(parent_col).alias(child_col))
        missing = child.where(F.col(child_col).isNotNull()).join(parents, child_col, "left_anti")
        part = missing.select(
            F.lit(spec.name).alias("table_name"),
            F.lit(f"foreign_{child_col}").alias("constraint_name"),
            F.col(spec.primary_key).cast("long").alias("row_key"),
            F.col(child_col).cast("string").alias("value"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def validate_accounts(users: DataFrame, creds: DataFrame) -> DataFrame:
    """Every constraint check over stored users and credentials in one violation table."""
    parts = [
        row_violations(users, USUARIO),
        row_violations(creds, CREDENCIAL),
        unique_violations(users, USUARIO),
        unique_violations(creds, CREDENCIAL),
        foreign_key_violations(creds, users, CREDENCIAL),
    ]
    for df, spec in ((users, USUARIO), (creds, CREDENCIAL)):
        parts.append(
            primary_key_violations(df, spec).select(
                "table_name",
                F.lit("primary_key").alias("constraint_name"),
                "row_key",
                F.col("rows").cast("string").alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*VIOLATION_COLUMNS)


def require_valid(violations: DataFrame, what: str) -> None:
    """Refuse a downstream write when the violation table is not empty."""
    sample = violations.limit(5).collect()
    if sample:
        raise ConstraintViolation(f"{what}: refused, violations found, e.g. {[r.asDict() for r in sample]}")


def sorted_names(flags: list[tuple[str, Column]]) -> Column:
    """The sorted array of names whose condition is true."""
    return F.array_sort(F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags]), lambda x: x.isNotNull()))


def flag_shared(df: DataFrame, key: str, col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: another key holds a value equal ignoring case and accents."""
    shared = shared_values(df, key, col, collated=True).select(key, F.lit(True).alias(flag))
    return df.join(shared, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def quarantine_invalid_users(users: DataFrame) -> DataFrame:
    """Per distinct user, the sorted list of constraints it breaks and whether it is quarantined."""
    rows = distinct_rows(users, USUARIO)
    rows = flag_shared(rows, "id_usuario", "username", "_dup_username")
    rows = flag_shared(rows, "id_usuario", "email", "_dup_email")
    flags = [
        ("not_null_apellido", F.col("apellido").isNull()),
        ("not_null_estado", F.col("estado").isNull()),
        ("blank_nombre", F.col("nombre") == F.lit("")),
        ("blank_apellido", F.col("apellido") == F.lit("")),
        ("length_username", F.char_length("username") > 60),
        ("length_nombre", F.char_length("nombre") > 100),
        ("length_apellido", F.char_length("apellido") > 100),
        ("length_email", F.char_length("email") > 120),
        ("length_estado", F.char_length("estado") > 15),
        ("check_estado", F.col("estado").isNotNull() & ~in_state_domain("estado")),
        ("unique_username", F.col("_dup_username")),
        ("unique_email", F.col("_dup_email")),
    ]
    out = rows.select("*", sorted_names(flags).alias("violations"))
    return out.select("id_usuario", "violations", (F.size("violations") > 0).alias("quarantined"), *[
        c for c in USUARIO.names if c != "id_usuario"
    ])


def judge_credentials(creds: DataFrame, valid_users: DataFrame) -> DataFrame:
    """Credentials with the sorted list of what keeps each from being stored under ``valid_users``.

    Of several credentials of one user that pass all else, the one with the
    smallest id passes; the others break ``unique_usuario_id``.
    """
    owners = valid_users.select(F.col("id_usuario").alias("usuario_id"), F.lit(True).alias("_owned")).distinct()
    flags = [(name, cond) for name, cond, _ in not_null_checks(CREDENCIAL) + length_checks(CREDENCIAL) + check_checks(CREDENCIAL)]
    flags.append(("foreign_usuario_id", F.col("_owned").isNull()))
    judged = creds.join(owners, "usuario_id", "left").select(*CREDENCIAL.names, sorted_names(flags).alias("violations"))
    passing = F.size("violations") == 0
    first = judged.where(passing).groupBy("usuario_id").agg(F.min("id_credencial").alias("_first"))
    repeated = passing & (F.col("id_credencial") != F.col("_first"))
    return judged.join(first, "usuario_id", "left").select(
        *CREDENCIAL.names,
        F.when(repeated, F.array(F.lit("unique_usuario_id"))).otherwise(F.col("violations")).alias("violations"),
    )
