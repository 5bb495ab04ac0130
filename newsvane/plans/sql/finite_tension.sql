-- The tension readings without NaN and infinity.
SELECT date, if(isfinite(strait_tension), strait_tension, NULL) AS strait_tension,
       if(isfinite(border_tension), border_tension, NULL) AS border_tension,
       if(isfinite(cloud_cover), cloud_cover, NULL) AS cloud_cover
FROM tension_scores
