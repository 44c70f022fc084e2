"""Request bodies and reply extraction for local model servers.

Five servers share four wire formats. Bodies are built with ``to_json`` over
a struct and replies are read by JSON path, both as JVM expressions, so only
the HTTP call itself (``operators.inference``) needs Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislekit.functions.replies import strict_json
from aislekit.functions.rules import col_of

# Sampling defaults used by every provider.
DEFAULT_TEMPERATURE = 0.1
DEFAULT_TOP_P = 0.9
DEFAULT_MAX_TOKENS = 200
DEFAULT_TIMEOUT_S = 60


@dataclass(frozen=True)
class Provider:
    name: str
    wire_format: str  # generate, chat, webui or completion
    path: str
    default_model: str | None


# Server -> wire format, endpoint path and default model name.
PROVIDERS = {
    "ollama": Provider("ollama", "generate", "/api/generate", "llama3.2:3b"),
    "lmstudio": Provider("lmstudio", "chat", "/v1/chat/completions", "local-model"),
    "localai": Provider("localai", "chat", "/v1/chat/completions", "gpt-3.5-turbo"),
    "textgen_webui": Provider("textgen_webui", "webui", "/api/v1/generate", None),
    "llamafile": Provider("llamafile", "completion", "/completion", None),
}

# Wire format -> JSON path of the reply text in a response body.
REPLY_PATHS = {
    "generate": "$.response",
    "chat": "$.choices[0].message.content",
    "webui": "$.results[0].text",
    "completion": "$.content",
}


def request_body(
    prompt: str | Column,
    provider: str,
    model: str | None = None,
    temperature: float = DEFAULT_TEMPERATURE,
    top_p: float = DEFAULT_TOP_P,
    max_tokens: int = DEFAULT_MAX_TOKENS,
) -> Column:
    """The JSON request body a provider expects for one prompt."""
    p = PROVIDERS[provider]
    prompt = col_of(prompt)
    model = F.lit(model or p.default_model)
    t, tp, mt = F.lit(float(temperature)), F.lit(float(top_p)), F.lit(int(max_tokens))
    if p.wire_format == "generate":
        body = F.struct(
            model.alias("model"),
            prompt.alias("prompt"),
            F.lit(False).alias("stream"),
            F.struct(t.alias("temperature"), tp.alias("top_p"), mt.alias("num_predict")).alias("options"),
        )
    elif p.wire_format == "chat":
        fields = [
            model.alias("model"),
            F.array(F.struct(F.lit("user").alias("role"), prompt.alias("content"))).alias("messages"),
            t.alias("temperature"),
            mt.alias("max_tokens"),
        ]
        if provider == "lmstudio":
            fields.append(F.lit(False).alias("stream"))
        body = F.struct(*fields)
    elif p.wire_format == "webui":
        body = F.struct(
            prompt.alias("prompt"),
            mt.alias("max_new_tokens"),
            t.alias("temperature"),
            tp.alias("top_p"),
            F.lit(True).alias("do_sample"),
            F.lit(-1).alias("seed"),
            F.lit(True).alias("add_bos_token"),
            F.lit(2048).alias("truncation_length"),
            F.lit(False).alias("ban_eos_token"),
            F.lit(True).alias("skip_special_tokens"),
            F.array().cast("array<string>").alias("stopping_strings"),
        )
    else:
        body = F.struct(
            prompt.alias("prompt"),
            mt.alias("n_predict"),
            t.alias("temperature"),
            tp.alias("top_p"),
            F.lit(False).alias("stream"),
        )
    return F.to_json(body)


def reply_text(body: str | Column, wire_format: str | Column) -> Column:
    """The reply string inside a response body; null when absent or null.

    ``wire_format`` may be a literal name or a column of names."""
    v = strict_json(body)
    if isinstance(wire_format, str):
        return F.try_variant_get(v, REPLY_PATHS[wire_format], "string")
    expr = None
    for fmt, path in REPLY_PATHS.items():
        value = F.try_variant_get(v, path, "string")
        expr = F.when(wire_format == fmt, value) if expr is None else expr.when(wire_format == fmt, value)
    return expr
