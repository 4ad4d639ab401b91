"""Read-only analyses of listings, postings, captures and the fetch log."""
