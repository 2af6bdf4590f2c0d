-- uses: snapshot_extremes
SELECT * FROM snapshot_extremes WHERE kpi <> 'Windiest'
