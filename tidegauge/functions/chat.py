"""Build requests and parse responses in the standard chat-completion JSON format."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.functions.common import ColumnOrName, as_column, bind

# Model used when the caller does not specify one.
DEFAULT_MODEL = "deepseek-v3"

HTTP_OK = 200

# Keep choices as raw strings so a malformed later choice cannot break parsing of the first. Parse the content as a
# variant, because a string field would also accept a number or an object.
REPLY_SCHEMA = "struct<choices: array<string>>"
CHOICE_SCHEMA = "struct<message: struct<content: variant>>"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

PromptBuilder = Callable[[Column], Column]


def unchanged_prompt(text: Column) -> Column:
    return text


def request_body(prompt: ColumnOrName, model: str = DEFAULT_MODEL) -> Column:
    """Build a single-line JSON request with ``prompt`` as the user message. A null prompt becomes JSON null."""
    message = F.struct(F.lit("user").alias("role"), as_column(prompt).alias("content"))
    request = F.struct(
        F.lit(model).alias("model"),
        F.lit(True).alias("search_info"),
        F.array(message).alias("messages"),
    )
    return F.to_json(request, {"ignoreNullFields": "false"})


def reply_content(http_status: ColumnOrName, body: ColumnOrName) -> Column:
    """Extract the first choice's content if the status is 200, the body is valid JSON and the content is a string."""
    # Spark ignores trailing data after a complete JSON value. To detect it, wrap the body in an envelope that ends
    # with the body's checksum: trailing data prevents the parser from reaching that field.
    checksum = F.xxhash64(body)
    envelope_json = F.concat(
        F.lit('{"replies":['),
        as_column(body),
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    envelope = F.from_json(
        envelope_json, f"replies array<{REPLY_SCHEMA}>, seal bigint", _STRICT_JSON
    )

    def extract_content(parsed: Column) -> Column:
        choice = F.get(F.get(parsed["replies"], 0)["choices"], 0)
        content = F.from_json(choice, CHOICE_SCHEMA)["message"]["content"]
        # Check the raw body: a string-valued choice is already unquoted here and could be misparsed as an object.
        is_object = F.isnotnull(F.get_json_object(body, "$.choices[0].message"))
        is_valid = (
            (parsed["seal"] == checksum)
            & (F.array_size(parsed["replies"]) == 1)
            & is_object
        )
        return F.when(
            is_valid & (F.schema_of_variant(content) == "STRING"),
            content.cast("string"),
        )

    return F.when(as_column(http_status) == HTTP_OK, bind(envelope, extract_content))


def clean_response(text: ColumnOrName) -> Column:
    """Remove spaces and line feeds, preserving all other whitespace."""
    return F.replace(F.replace(text, F.lit("\n")), F.lit(" "))
