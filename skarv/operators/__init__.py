"""DataFrame-to-DataFrame operators: ranking, sampling, filters, scaling, imputation."""
