"""Consumer lending pipelines for accepted and rejected loans, from raw exports to three models."""
