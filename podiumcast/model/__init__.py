"""The finishing-position model: 15 input features, gradient-boosted trees and model persistence."""
