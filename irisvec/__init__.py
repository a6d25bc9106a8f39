"""irisvec: multimodal embedding and retrieval as Spark DataFrame jobs.

Images and text become vector tables, vector tables become searchable
collections (exact and inverted-file search), and search hits become
context for retrieval-augmented generation.  Everything is expressed with
the DataFrame API so Catalyst plans it and the cluster scales it; Python
only runs inside Arrow-batched tasks where a model or a block matrix
product is needed.
"""

__all__ = ["session"]
