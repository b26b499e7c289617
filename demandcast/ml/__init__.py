"""Model steps: training rows, scaling, category encoding, per-plant boosted trees and
the recursive multi-week forecast."""
