"""DataFrame transformations: cleaning, profiling, sampling, preprocessing and evaluation."""
