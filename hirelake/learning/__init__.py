"""Machine learning jobs: classification, regression, clustering and vocabulary learning."""
