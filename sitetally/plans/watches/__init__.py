"""Smartwatch assignments, activity readings and device inventory per site."""
