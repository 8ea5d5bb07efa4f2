"""Operations on text corpora and embeddings for preparing language-model training data."""
