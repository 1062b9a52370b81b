"""Models trained on data: word vectors, random forests, hyperparameter tuning, linear regression and clustering."""
