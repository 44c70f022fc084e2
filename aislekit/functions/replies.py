"""Reading labels out of free-text language-model replies.

A reply should hold a JSON object with the keys below. Two ways of finding
it are supported:

* ``"objects"``: every span from ``{`` to the next ``}`` with no other brace
  inside, in order; the first that is a strict JSON object wins;
* ``"outer"``: the single span from the first ``{`` to the last ``}``.

Parsing goes through ``VariantType`` (``try_parse_json``), which is strict:
double quotes only, no duplicate keys, no NaN. A reply whose category or
subcategory is present but not a string is unusable. All of this runs as
JVM expressions; ``reply_is_usable`` is the same rule in plain Python for
deciding, inside an inference task, whether to ask the model again.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislekit.functions.rules import col_of
from aislekit.functions.text import ustrip

# Keys of a labelled review and of a model reply.
TEXT_KEY = "отзыв"
CATEGORY_KEY = "категория"
SUBCATEGORY_KEY = "подкатегория"
TAGS_KEY = "теги"

BRACE_FREE_OBJECT = r"\{[^{}]*\}"
OUTER_OBJECT = r"(?s)\{.*\}"


def strict_json(text: str | Column) -> Column:
    """Parse text holding exactly one JSON value into a variant (null if not).

    ``try_parse_json`` stops after the first complete value and ignores
    what follows, so ``{..}\n{..}`` would pass; parsing ``[text]`` and
    taking its only element rejects such trailing content. Values separated by
    commas make further elements and are rejected as well."""
    parsed = F.try_parse_json(F.concat(F.lit("["), col_of(text), F.lit("]")))
    item = lambda at: F.try_variant_get(parsed, f"$[{at}]", "variant")
    return F.when(item(1).isNull(), item(0))


def key_path(key: str) -> str:
    return f'$["{key}"]'


def json_object(reply: str | Column, span: str = "objects") -> Column:
    """The reply's JSON object as a variant, or null when there is none."""
    reply = col_of(reply)
    if span == "objects":
        candidates = F.regexp_extract_all(reply, F.lit(BRACE_FREE_OBJECT), 0)
        first = F.try_element_at(F.filter(candidates, lambda c: strict_json(c).isNotNull()), F.lit(1))
        return strict_json(first)
    if span == "outer":
        return strict_json(F.regexp_extract(reply, OUTER_OBJECT, 0))
    raise ValueError(f"unknown span {span!r}")


def _is_string_or_absent(v: Column, key: str) -> Column:
    field = F.try_variant_get(v, key_path(key), "variant")
    return field.isNull() | (F.schema_of_variant(field) == F.lit("STRING"))


def string_tags(v: Column) -> Column:
    """String elements of the tags field, in order; [] when absent or not an array."""
    arr = F.coalesce(
        F.try_variant_get(v, key_path(TAGS_KEY), "array<variant>"), F.array().cast("array<variant>")
    )
    strings = F.filter(arr, lambda x: F.schema_of_variant(x) == F.lit("STRING"))
    return F.transform(strings, lambda x: F.variant_get(x, "$", "string"))


def parse_reply(
    reply: str | Column,
    span: str = "objects",
    trim_labels: bool = True,
    trim_tags: bool = True,
) -> Column:
    """``struct<ok, category, subcategory, tags>`` read from a reply.

    Missing keys give '' and []; when ``ok`` is false the other fields are null."""
    v = json_object(reply, span)
    ok = v.isNotNull() & _is_string_or_absent(v, CATEGORY_KEY) & _is_string_or_absent(v, SUBCATEGORY_KEY)

    def label(key: str) -> Column:
        text = F.coalesce(F.try_variant_get(v, key_path(key), "string"), F.lit(""))
        return ustrip(text) if trim_labels else text

    tags = string_tags(v)
    if trim_tags:
        tags = F.transform(tags, ustrip)
    return F.struct(
        ok.alias("ok"),
        F.when(ok, label(CATEGORY_KEY)).alias("category"),
        F.when(ok, label(SUBCATEGORY_KEY)).alias("subcategory"),
        F.when(ok, tags).alias("tags"),
    )


# --- The same rule in Python, for retry decisions inside a task -------------


def _no_duplicate_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _strict_object(text: str):
    def reject_constant(name):
        raise ValueError(name)

    try:
        value = json.loads(text, object_pairs_hook=_no_duplicate_keys, parse_constant=reject_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def reply_is_usable(reply: str | None, span: str = "objects") -> bool:
    """True when ``parse_reply`` would mark the reply ok."""
    if not reply:
        return False
    if span == "objects":
        candidates = re.findall(BRACE_FREE_OBJECT, reply)
    else:
        m = re.search(OUTER_OBJECT, reply)
        candidates = [m.group(0)] if m else []
    for text in candidates:
        obj = _strict_object(text)
        if obj is not None:
            return all(not (k in obj and not isinstance(obj[k], str)) for k in (CATEGORY_KEY, SUBCATEGORY_KEY))
    return False
