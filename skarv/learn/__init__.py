"""Learners: Gaussian naive Bayes, logistic regression, k-means, Gaussian mixtures.

Models are small (at most a few thousand numbers), so each training
iteration is one distributed aggregate whose result comes back to the
driver as the next model, and the model travels to the tasks as literals.
"""
