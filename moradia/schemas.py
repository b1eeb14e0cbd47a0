"""Declared schemas of the four raw portfolio tables and their audited keys."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

MUNICIPIOS = T.StructType(
    [
        T.StructField("id_municipio", T.LongType()),
        T.StructField("nome_municipio", T.StringType()),
        T.StructField("uf", T.StringType()),
        T.StructField("populacao", T.LongType()),
        T.StructField("idhm", T.DoubleType()),
        T.StructField("deficit_habitacional", T.LongType()),
    ]
)

PROJETOS = T.StructType(
    [
        T.StructField("id_projeto", T.LongType()),
        T.StructField("id_municipio", T.LongType()),
        T.StructField("nome_projeto", T.StringType()),
        T.StructField("programa", T.StringType()),
        T.StructField("modalidade", T.StringType()),
        T.StructField("tipologia", T.StringType()),
        T.StructField("situacao", T.StringType()),
        T.StructField("unidades_previstas", T.LongType()),
        T.StructField("unidades_entregues", T.LongType()),
        T.StructField("valor_total", MONEY),
        T.StructField("valor_repassado", MONEY),
        T.StructField("dt_inicio", T.StringType()),
        T.StructField("dt_conclusao_prevista", T.StringType()),
        T.StructField("dt_conclusao_real", T.StringType()),
    ]
)

PAGAMENTOS = T.StructType(
    [
        T.StructField("id_pagamento", T.LongType()),
        T.StructField("id_projeto", T.LongType()),
        T.StructField("etapa", T.StringType()),
        T.StructField("valor_pago", MONEY),
        T.StructField("dt_pagamento", T.StringType()),
        T.StructField("status_pagamento", T.StringType()),
    ]
)

BENEFICIARIOS = T.StructType(
    [
        T.StructField("id_beneficiario", T.LongType()),
        T.StructField("id_projeto", T.LongType()),
        T.StructField("cpf", T.StringType()),
        T.StructField("sexo", T.StringType()),
        T.StructField("renda_mensal", MONEY),
        T.StructField("faixa_renda", T.StringType()),
    ]
)

# An older register of people housed by projects; only some summaries read it.
ATENDIMENTOS_ANTERIORES = T.StructType(
    [
        T.StructField("id_atendimento", T.LongType()),
        T.StructField("id_projeto", T.LongType()),
        T.StructField("cpf", T.StringType()),
        T.StructField("dt_atendimento", T.StringType()),
    ]
)

RAW_SCHEMAS = {
    "municipios": MUNICIPIOS,
    "projetos": PROJETOS,
    "pagamentos": PAGAMENTOS,
    "beneficiarios": BENEFICIARIOS,
}

TABLE_NAMES = tuple(RAW_SCHEMAS)

# Key columns whose nulls the audit counts, per table, in report order.
AUDITED_KEYS = {
    "municipios": ("id_municipio", "nome_municipio", "uf"),
    "projetos": ("id_projeto", "id_municipio", "nome_projeto", "situacao"),
    "beneficiarios": ("id_beneficiario", "id_projeto", "cpf", "renda_mensal"),
    "pagamentos": ("id_pagamento", "id_projeto", "dt_pagamento", "status_pagamento"),
}

# Columns the cleaning rules cannot run without.
REQUIRED_COLUMNS = {
    "projetos": ("situacao", "dt_conclusao_real", "dt_inicio"),
    "pagamentos": ("dt_pagamento",),
}
