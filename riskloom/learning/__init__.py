"""Distributed learners and cross-validation.

Learners take the combined train and test rows, with columns `split`, `sk_id_curr`, `target` and
the model inputs. For trees and neural networks, the input is a single `features` array column.
"""
