"""Row-by-row Python versions of the file-lane rules, used as independent
references for the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import math
import re

from campusflow.functions.text import NULL_TOKENS

TEXT = ["nome_curso", "modalidade", "area_conhecimento", "nome_unidade", "cidade", "uf", "status_matricula",
        "tipo_contrato"]
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
ISO = re.compile(r"\d{4}-\d{2}-\d{2}")
FEE_BANDS = [(500, "Ate R$500"), (1000, "R$501-1000"), (2000, "R$1001-2000"), (5000, "R$2001-5000")]
TENURE_BANDS = [(6, "0-6 meses"), (12, "7-12 meses"), (24, "13-24 meses"), (48, "25-48 meses")]
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December"]


def token_null(v):
    return None if v is None or v == "" or v in NULL_TOKENS else v


def clean_text(row: dict) -> dict:
    out = dict(row)
    for c in TEXT:
        v = token_null(row[c])
        out[c] = None if v is None else v.strip().title()
    if out["uf"] is not None:
        out["uf"] = out["uf"].upper()
    out["tipo_contrato"] = out["tipo_contrato"] if out["tipo_contrato"] is not None else "Nao informado"
    reason = token_null(row["motivo_cancelamento"])
    out["motivo_cancelamento"] = reason if reason is not None else "Nao informado"
    return out


def parse_fee(v) -> float:
    if v is None:
        return 0.0
    s = v.strip()
    return float(s) if NUMBER.fullmatch(s) else 0.0


def parse_date(v):
    if v is None or not ISO.fullmatch(v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def band(v, bands, top):
    if v is None or v <= 0:
        return None
    for edge, label in bands:
        if v <= edge:
            return label
    return top


def round_half_up(x: float, nd: int) -> float:
    q = 10 ** nd
    return math.floor(x * q + 0.5) / q


def process(rows: list[dict], as_of: dt.date) -> list[dict]:
    first = {}
    for r in sorted(rows, key=lambda r: (r["arquivo"], r["linha"])):
        first.setdefault(r["matricula_id"], r)
    out = []
    for r in first.values():
        c = clean_text(r)
        c["valor_mensalidade"] = parse_fee(r["valor_mensalidade"])
        for d in ("data_matricula", "data_previsao_conclusao", "data_conclusao"):
            c[d] = parse_date(r[d])
        start, end = c["data_matricula"], c["data_conclusao"] or as_of
        c["ano_matricula"] = start.year if start else None
        c["mes_matricula"] = start.month if start else None
        c["nome_mes"] = MONTHS[start.month - 1] if start else None
        c["semestre"] = 1 if start and start.month <= 6 else 2
        if start is None:
            c["duracao_meses"] = None
        else:
            days = max((end - start).days, 0)
            c["duracao_meses"] = round_half_up(days / 30.436875, 1)
        status = (c["status_matricula"] or "").lower()
        for flag, name in (("flag_ativo", "ativo"), ("flag_cancelado", "cancelado"), ("flag_formado", "formado"),
                           ("flag_trancado", "trancado")):
            c[flag] = int(status == name)
        c["faixa_mensalidade"] = band(c["valor_mensalidade"], FEE_BANDS, "Acima R$5000")
        c["faixa_permanencia"] = band(c["duracao_meses"], TENURE_BANDS, "Mais de 48 meses")
        out.append(c)
    return out


def latest(rows: list[dict]) -> list[dict]:
    best = {}
    for r in rows:
        if r["matricula_id"] is None:
            continue
        k = (r["data_extracao"], r["arquivo"], r["linha"])
        cur = best.get(r["matricula_id"])
        if cur is None or k > (cur["data_extracao"], cur["arquivo"], cur["linha"]):
            best[r["matricula_id"]] = r
    out = []
    for r in best.values():
        c = clean_text(r)
        c["valor_mensalidade"] = parse_fee(r["valor_mensalidade"])
        for d in ("data_matricula", "data_previsao_conclusao", "data_conclusao"):
            c[d] = parse_date(r[d])
        out.append(c)
    return out
