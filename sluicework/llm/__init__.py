"""Prepare a text corpus for language model training: filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this subpackage. Its operators follow these conventions:

* Null text is treated as an empty string. Texts are loaded whole, so task memory scales with the longest text.
* An empty input produces an empty result with the usual schema.
* Input columns that an operator does not reference never affect it. If they are passed through to the output, any
  column with the same name as an output column is overwritten.
* Intermediate results are written to shared storage, so losing an executor does not change the results.
"""
