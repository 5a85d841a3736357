"""An iterative JSON tokenizer for cases Spark's parser doesn't support: unlimited nesting and in-place edits."""

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_LITERAL_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
)
_TOKEN_PATTERN = re.compile(
    rf"(?P<string>{_STRING_PATTERN})|(?P<plain>{_LITERAL_PATTERN})|[^ \t\r\n]"
)
_VALUE_START_TOKENS = {"string", "plain", "{", "["}
_LEAVES_TYPE = pa.list_(pa.struct({"path": pa.string(), "token": pa.string()}))


def iter_leaf_tokens(text: str) -> Iterator[tuple[list[str | None], re.Match]]:
    """Yield the key path and token of each scalar. None marks an array level; the path list is reused between yields.

    Raises ValueError unless the input is exactly one JSON value, possibly only at the end of iteration.
    """
    path = []
    expected_types = _VALUE_START_TOKENS
    expects_key = False
    for token in _TOKEN_PATTERN.finditer(text):
        if (token_type := token.lastgroup or token[0]) not in expected_types:
            raise ValueError(f"not JSON at character {token.start()}")
        if token_type == "{":
            path.append("")
            expected_types = {"string", "}"}
            expects_key = True
        elif token_type == "[":
            path.append(None)
            expected_types = _VALUE_START_TOKENS | {"]"}
        elif token_type in ",:":
            expects_key = token_type == "," and path[-1] is not None
            expected_types = {"string"} if expects_key else _VALUE_START_TOKENS
        elif token_type == "string" and expects_key:
            path[-1], expected_types = json.loads(token[0]), {":"}
        else:
            if token_type in "]}":
                path.pop()
            else:
                yield path, token
            expected_types = {",", "]" if path[-1] is None else "}"} if path else set()
    if expected_types:
        raise ValueError("the JSON is cut off")


@arrow_udf(from_arrow_type(_LEAVES_TYPE))
def leaf_tokens(texts: pa.Array) -> pa.Array:
    """Return the dotted `path` and raw `token` of every string, number and boolean, or an empty array for invalid JSON."""

    def extract_leaves(text: str) -> list[tuple[str, str]]:
        try:
            leaves = (
                (path, token[0])
                for path, token in iter_leaf_tokens(text)
                if token[0] != "null"
            )
            return [
                (".".join(key for key in path if key is not None), token)
                for path, token in leaves
            ]
        except ValueError:
            return []

    return pa.array(
        [extract_leaves(text or "") for text in texts.to_pylist()], _LEAVES_TYPE
    )


@arrow_udf(StringType())
def with_identifier_values(patients: pa.Array, renamings: pa.Array) -> pa.Array:
    """Replace identifier values in patient JSON using each row's `renamings` map, preserving all other characters."""

    def replace_identifiers(text: str, replacements: dict[str, str]) -> str:
        parts, offset = [], 0
        for path, token in iter_leaf_tokens(text):
            if path == ["identifier", None, "value"] and token[0] != "null":
                value = (
                    json.loads(token[0]) if token.lastgroup == "string" else token[0]
                )
                if value in replacements:
                    parts += text[offset : token.start()], json.dumps(
                        replacements[value], ensure_ascii=False
                    )
                    offset = token.end()
        return "".join([*parts, text[offset:]])

    updated_patients = (
        replace_identifiers(text, dict(pairs))
        for text, pairs in zip(patients.to_pylist(), renamings.to_pylist())
    )
    return pa.array(updated_patients, pa.string())
