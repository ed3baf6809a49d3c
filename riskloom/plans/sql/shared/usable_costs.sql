-- The billed costs that can be trained on, with sex, smoker and region coded.
SELECT dossier_id, age, (sex IN ('female', 'femme'))::INT AS sex, bmi, children,
    (smoker IN ('yes', 'oui'))::INT AS smoker, region, charges,
    (region = 'northwest')::INT AS region_northwest,
    (region = 'southeast')::INT AS region_southeast,
    (region = 'southwest')::INT AS region_southwest
FROM frais_medicaux f
WHERE age IS NOT NULL AND bmi IS NOT NULL AND children IS NOT NULL AND charges >= 0
    AND f.sex IN ('female', 'femme', 'male', 'homme')
    AND f.smoker IN ('yes', 'oui', 'no', 'non')
    AND region IN ('northeast', 'northwest', 'southeast', 'southwest')
