"""Declared table layouts for the account database.

Spark's built-in Parquet tables cannot declare keys, CHECK constraints or
identity columns, so each table is described once here and the constraint
jobs (`acctlake.operators.constraints`) and loaders read these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
    "array<string>": T.ArrayType(T.StringType()),
}


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    data_type: str
    nullable: bool = False
    max_length: int | None = None
    default: str | None = None
    key_role: str | None = None

    @property
    def spark_type(self) -> T.DataType:
        return _TYPES[self.data_type]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: str | None = None
    unique: tuple[str, ...] = field(default_factory=tuple)
    # (child column, parent table, parent column)
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)
    # columns whose value must lie in the state domain
    state_columns: tuple[str, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.spark_type, c.nullable) for c in self.columns]
        )

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def not_null(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def limits(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length is not None}


C = ColumnSpec

USUARIO = TableSpec(
    "usuario",
    (
        C("id_usuario", "bigint", key_role="primary"),
        C("eliminado", "boolean", default="false"),
        C("username", "string", max_length=60, key_role="unique"),
        C("nombre", "string", max_length=100),
        C("apellido", "string", max_length=100),
        C("email", "string", max_length=120, key_role="unique"),
        C("fecha_registro", "timestamp_ntz", default="now"),
        C("activo", "boolean", default="true"),
        C("estado", "string", max_length=15, default="ACTIVO"),
    ),
    primary_key="id_usuario",
    unique=("username", "email"),
    state_columns=("estado",),
)

CREDENCIAL = TableSpec(
    "credencial_acceso",
    (
        C("id_credencial", "bigint", key_role="primary"),
        C("eliminado", "boolean", default="false"),
        C("usuario_id", "bigint", key_role="unique foreign"),
        C("estado", "string", max_length=15),
        C("ultima_sesion", "timestamp", nullable=True),
        C("hash_password", "string", max_length=255),
        C("salt", "string", nullable=True, max_length=64),
        C("ultimo_cambio", "timestamp_ntz", nullable=True),
        C("requiere_reset", "boolean", default="false"),
    ),
    primary_key="id_credencial",
    unique=("usuario_id",),
    foreign_keys=(("usuario_id", "usuario", "id_usuario"),),
    state_columns=("estado",),
)

ESTADO = TableSpec(
    "estado",
    (
        C("id_estado", "bigint", key_role="primary"),
        C("nombre_estado", "string", max_length=20, key_role="unique"),
    ),
    primary_key="id_estado",
    unique=("nombre_estado",),
)

LOG_ERRORES = TableSpec(
    "log_errores",
    (
        C("id_log", "bigint", key_role="primary"),
        C("fecha_hora", "timestamp_ntz", default="now"),
        C("procedimiento", "string", max_length=100),
        C("nivel", "string", max_length=10),
        C("codigo_sql", "int", nullable=True),
        C("estado_sql", "string", nullable=True, max_length=5),
        C("mensaje_error", "string"),
        C("intentos", "int", nullable=True),
    ),
    primary_key="id_log",
)

# The four tables of the account database, in creation order.
ACCOUNT_TABLES = (USUARIO, CREDENCIAL, ESTADO, LOG_ERRORES)


def _input(name: str, cols: list[tuple[str, str]]) -> TableSpec:
    return TableSpec(name, tuple(C(n, t, nullable=True) for n, t in cols))


# Batches of requests and changes the jobs receive. Everything is nullable on
# read; the jobs decide what a NULL means.
ALTA_USUARIO = _input(
    "alta_usuario",
    [
        ("seq", "bigint"),
        ("username", "string"),
        ("nombre", "string"),
        ("apellido", "string"),
        ("email", "string"),
        ("fecha_registro", "timestamp_ntz"),
        ("activo", "boolean"),
        ("estado", "string"),
    ],
)
SOLICITUD_PASSWORD = _input(
    "solicitud_password",
    [
        ("seq", "bigint"),
        ("usuario_id", "bigint"),
        ("hash_password", "string"),
        ("salt", "string"),
        ("recibido", "timestamp_ntz"),
    ],
)
SOLICITUD_ACTIVO = _input(
    "solicitud_activo",
    [("seq", "bigint"), ("id_usuario", "bigint"), ("activo", "boolean"), ("recibido", "timestamp_ntz")],
)
SOLICITUD_ESTADO = _input(
    "solicitud_estado",
    [("seq", "bigint"), ("id_usuario", "bigint"), ("estado", "string"), ("recibido", "timestamp_ntz")],
)
INTENTOS = _input(
    "intentos",
    [("request_id", "bigint"), ("id_usuario", "bigint"), ("attempt", "int"), ("failed", "boolean")],
)
CAMBIOS = _input(
    "cambios",
    [
        ("txn_id", "bigint"),
        ("commit_seq", "bigint"),
        ("stmt_seq", "int"),
        ("id_usuario", "bigint"),
        ("set_cols", "array<string>"),
        ("nombre", "string"),
        ("activo", "boolean"),
    ],
)
LECTURAS = _input("lecturas", [("read_id", "bigint"), ("id_usuario", "bigint"), ("position", "bigint")])
MAPA_IDS = _input("mapa_ids", [("old_id", "bigint"), ("new_id", "bigint")])
BAJAS = _input("bajas", [("seq", "bigint"), ("id_usuario", "bigint"), ("solicitado", "timestamp_ntz")])

SPECS = {
    s.name: s
    for s in (
        *ACCOUNT_TABLES,
        ALTA_USUARIO,
        SOLICITUD_PASSWORD,
        SOLICITUD_ACTIVO,
        SOLICITUD_ESTADO,
        INTENTOS,
        CAMBIOS,
        LECTURAS,
        MAPA_IDS,
        BAJAS,
    )
}

# The state domain of `estado` columns and the catalogue rows (id, name).
STATE_ACTIVE = "ACTIVO"
STATE_INACTIVE = "INACTIVO"
STATE_DOMAIN = (STATE_ACTIVE, STATE_INACTIVE)
