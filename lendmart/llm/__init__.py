"""Prepare text for training language models: filter, deduplicate, scrub, tokenize and pack it.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- null text is treated as an empty string, and a null ``doc_id`` is handled like any other ID;
- every input row produces output, so duplicate rows produce duplicate results and empty input produces empty output;
- text is never truncated, regardless of length;
- extra columns are ignored, regardless of name. Functions that return documents pass them through unchanged.

Nothing else in the library depends on this package.
"""
