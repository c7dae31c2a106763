"""Input table schemas for the corpus jobs."""

from featureloom.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<double>")
PAGES = Table("pages", "page_id bigint, url string, html string")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
