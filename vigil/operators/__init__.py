"""DataFrame -> DataFrame transforms: staging, marts, folds, analytics,
profiles and data-quality checks. None of them performs I/O."""
