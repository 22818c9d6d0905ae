-- The archive's rows, whatever the order they are stored in.
SELECT MMSI, BaseDateTime, LAT, LON, SOG, COG, Heading, VesselName, IMO, CallSign, VesselType, Status,
       Length, Width, Draft, Cargo, TransceiverClass
FROM position_reports
