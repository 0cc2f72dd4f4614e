"""The canonical contract schema and the field spec that drives normalization.

Each of the 25 contract fields is described once: its output type, the cleaner
that turns a raw JSON value into that type, and the input keys it is read from.
Normalization, validation and the reports that name fields all derive from this
single table, so a new feed dialect only needs new entries in ``inputs``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Cleaner kinds. Only ``id`` and the three coercing kinds can reject a record.
ID = "id"
TEXT = "text"
TAX_ID = "tax_id"
STATE = "state"
AMOUNT = "amount"
INTEGER = "integer"
TIMESTAMP = "timestamp"

REJECTING_KINDS = (ID, INTEGER, AMOUNT, TIMESTAMP)


@dataclass(frozen=True)
class Field:
    """One canonical field.

    ``inputs`` lists JSON paths in priority order; the first path *present* in a
    record wins even when its value is JSON null. ``nested`` marks fields lifted
    out of a nested object: the record's own top-level key comes first, then
    the member of the parent object.
    """

    name: str
    kind: str
    dtype: T.DataType
    inputs: tuple[str, ...]
    nested: bool = False


_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()

# The 25 output fields in table order, with the input keys each accepts
# (priority order; the field's own name is accepted too, last for aliased
# fields and first for the eight lifted out of nested objects).
FIELDS: tuple[Field, ...] = (
    Field("id", ID, _S, ("idContrato", "numeroControlePNCP", "id")),
    Field("numero_controle_pncp", TEXT, _S, ("numeroControlePNCP", "numero_controle_pncp")),
    Field("numero_aviso", TEXT, _S, ("numeroAviso", "numeroCompra", "numero_aviso")),
    Field("ano_compra", INTEGER, _L, ("anoCompra", "ano_compra")),
    Field("objeto", TEXT, _S, ("objeto", "objetoCompra", "objeto_compra")),
    Field("valor_total_homologado", AMOUNT, _D, ("valorTotalHomologado", "valor_total_homologado")),
    Field("modalidade_licitacao", TEXT, _S, ("modalidadeLicitacao", "modalidadeNome", "modalidade_licitacao")),
    Field("status_contrato", TEXT, _S, ("statusContrato", "situacaoCompraNome", "status_contrato")),
    Field("cnpj_contratada", TAX_ID, _S, ("cnpjContratada", "cnpj_contratada")),
    Field("razao_social_contratada", TEXT, _S, ("razaoSocialContratada", "razao_social_contratada")),
    Field("uf_contratada", STATE, _S, ("ufContratada", "uf_contratada")),
    Field("municipio_contratada", TEXT, _S, ("municipioContratada", "municipio_contratada")),
    Field("cnpj_orgao_entidade", TAX_ID, _S, ("cnpj_orgao_entidade", "orgaoEntidade.cnpj"), nested=True),
    Field("razao_social_orgao_entidade", TEXT, _S,
          ("razao_social_orgao_entidade", "orgaoEntidade.razaoSocial"), nested=True),
    Field("poder_id", TEXT, _S, ("poder_id", "orgaoEntidade.poderId"), nested=True),
    Field("esfera_id", TEXT, _S, ("esfera_id", "orgaoEntidade.esferaId"), nested=True),
    Field("uf_unidade_orgao", STATE, _S, ("uf_unidade_orgao", "unidadeOrgao.ufSigla"), nested=True),
    Field("municipio_unidade_orgao", TEXT, _S,
          ("municipio_unidade_orgao", "unidadeOrgao.municipioNome"), nested=True),
    Field("codigo_unidade_orgao", TEXT, _S, ("codigo_unidade_orgao", "unidadeOrgao.codigoUnidade"), nested=True),
    Field("nome_unidade_orgao", TEXT, _S, ("nome_unidade_orgao", "unidadeOrgao.nomeUnidade"), nested=True),
    Field("data_publicacao", TIMESTAMP, _TS, ("dataPublicacao", "dataPublicacaoPncp", "data_publicacao")),
    Field("data_inicio_vigencia", TIMESTAMP, _TS, ("dataInicioVigencia", "data_inicio_vigencia")),
    Field("data_fim_vigencia", TIMESTAMP, _TS, ("dataFimVigencia", "data_fim_vigencia")),
    Field("data_abertura_proposta", TIMESTAMP, _TS, ("dataAberturaProposta", "data_abertura_proposta")),
    Field("data_encerramento_proposta", TIMESTAMP, _TS,
          ("dataEncerramentoProposta", "data_encerramento_proposta")),
)

FIELD_NAMES: tuple[str, ...] = tuple(f.name for f in FIELDS)
BY_NAME: dict[str, Field] = {f.name: f for f in FIELDS}
KEY = "id"
VALUE_FIELDS: tuple[str, ...] = FIELD_NAMES[1:]


def names_of(kind: str) -> tuple[str, ...]:
    return tuple(f.name for f in FIELDS if f.kind == kind)


def nested_fields() -> tuple[Field, ...]:
    return tuple(f for f in FIELDS if f.nested)


def aliased_fields() -> tuple[Field, ...]:
    return tuple(f for f in FIELDS if not f.nested)


CONTRACT_SCHEMA = T.StructType([T.StructField(f.name, f.dtype, True) for f in FIELDS])

# The stored table carries one extra column that only the store owns.
STORE_EXTRA = "notes"
STORE_SCHEMA = T.StructType(CONTRACT_SCHEMA.fields + [T.StructField(STORE_EXTRA, _S, True)])
STORE_COLUMNS: tuple[str, ...] = FIELD_NAMES + (STORE_EXTRA,)

FEED_COLUMNS: tuple[str, ...] = (
    "record_seq", "scan_id", "page", "pos", "pub_date", "uf", "modality_code", "raw_json", "landed_at",
)
BATCH_ORDER: tuple[str, ...] = ("loaded_at", "batch_id", "arrival_seq")
BATCH_COLUMNS: tuple[str, ...] = ("arrival_seq", "batch_id", "loaded_at") + FIELD_NAMES
RESPONSE_COLUMNS: tuple[str, ...] = (
    "scan_id", "page", "attempt", "status", "url", "body", "transport_error", "fetched_at",
)
