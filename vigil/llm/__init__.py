"""Text-corpus operators: filtering, near-duplicate removal, language-model
scoring, decontamination, tokenisation, archives and chat formatting."""
