"""Operations that prepare text for language-model training: filter, deduplicate, score, mix, pack."""
