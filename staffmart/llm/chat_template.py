"""Chat template that delimits turns and escapes content to prevent special token injection."""

import re
from collections.abc import Iterable

TURN, TEXT, END = MARKERS = ("<|turn|>", "<|text|>", "<|end|>")

# Special tokens from common tokenizers and templates that downstream tools might interpret.
RESERVED_TOKENS = (
    "<|endoftext|>",
    "<|im_start|>",
    "<|im_end|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
)

_TURN_PATTERN = re.compile("(.*?)".join(map(re.escape, MARKERS)), re.DOTALL)


class ChatTemplate:
    r"""Render each turn as ``<|turn|>role<|text|>text<|end|>``.

    A special token in a role or text is escaped with a backslash after its first character. An
    already escaped token gets another: ``</s>`` becomes ``<\/s>``, which becomes ``<\\/s>``. All
    other text, including backslashes, is unchanged.
    """

    def __init__(self, reserved_tokens: Iterable[str] = RESERVED_TOKENS):
        tokens = sorted({*MARKERS, *reserved_tokens})
        reserved_chars = {"\\", *(token[:1] for token in tokens)}
        if any(
            len(token) < 2 or token[0] == "\\" or reserved_chars & set(token[1:])
            for token in tokens
        ):
            raise ValueError(
                "a control string must not hold a backslash or the start of another"
            )

        def compile_pattern(escape_re: str) -> re.Pattern:
            parts = ((re.escape(token[0]), re.escape(token[1:])) for token in tokens)
            return re.compile(
                "|".join(rf"{head}{escape_re}(?=\\*{tail})" for head, tail in parts)
            )

        self._bare = compile_pattern("")
        self._escaped = compile_pattern(r"\\")

    def escape(self, text: str) -> str:
        return self._bare.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[str, int, int]]]:
        """Return the rendered conversation and a ``(role, start, end)`` text span for each turn."""
        parts, spans, offset = [], [], 0
        for role, text in turns:
            header = f"{TURN}{self.escape(role)}{TEXT}"
            body = self.escape(text)
            spans.append((role, offset + len(header), offset + len(header) + len(body)))
            parts += header, body, END
            offset = spans[-1][2] + len(END)
        return "".join(parts), spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation into unescaped ``(role, text)`` pairs."""
        return [
            tuple(map(self.unescape, turn)) for turn in _TURN_PATTERN.findall(formatted)
        ]
