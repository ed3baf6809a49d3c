-- The risk categories with their cost ranges, decisions and both sets of premium coefficients.
SELECT * FROM (VALUES
    ('faible', '-inf'::DOUBLE, 5000, 'accepter', 1.20, 1.00),
    ('moyen', 5000, 15000, 'accepter', 1.35, 1.15),
    ('eleve', 15000, 30000, 'examiner', 1.50, 1.35),
    ('critique', 30000, 'inf'::DOUBLE, 'refuser', 1.80, 1.60)
) AS classes(categorie, cost_from, cost_below, decision, coefficient, profile_coefficient)
