-- uses: yearly_segments
SELECT * EXCLUDE (as_of) FROM yearly_segments WHERE as_of = 2018
