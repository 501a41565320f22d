-- The legs of both sources, on any chain.
-- uses: unfiltered_legs
SELECT * FROM unfiltered_legs WHERE allowed
